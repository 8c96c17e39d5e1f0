"""Removal of repeated and nearly repeated lines across a corpus.

Two lines match if the Jaccard similarity of their word sets is 0.8 or more. The join is
exact (prefix filtering with a positional filter, as in PPJoin, WWW 2008): the words of every
line are ordered from rare to common, so two matching lines must share one of the first few.
Candidates meet on such a word; their lengths, the word's positions and a 128-bit signature of
each set bound the overlap they can still reach, and the survivors are verified.

Copies don't pair up with each other. Equal word sets are collapsed before the join, so a line
that stands in a third of all documents counts once. Of a group of near copies, most match the
group's earliest line: these are found first, each by one comparison, and the join then only
looks for earlier matches of the other lines.

Everything runs as DataFrame expressions. Words are 31-bit hashes. Lines of up to ``SHORT`` words also
carry 64-bit hashes, by which they are compared, since there a single false match would remove a
different line. Longer lines stay alike in most words even then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.columns import unused
from quotelake.session import run_dir

#: Lines without any word part paragraphs and always stay.
WORDED = r"\S"
#: Words up to which lines are compared by 64-bit hashes. Longer lines match with one word more or less.
SHORT = 8
#: Cells of the table of word frequencies. It orders words; any table gives right results.
SLOTS = 1 << 20
#: Rows up to which a side of a join is sent to all executors, some 50 MB.
SMALL = 3_000_000
#: Line numbers are below this, so document id and line number make one ordered number.
LINES = 1 << 31
#: Document ids up to this size leave that number in 64 bits.
IDS = 1 << 32
#: What sizes and signatures of two sets must fulfil if the sets match.
MAY_MATCH = """9 * (bit_count(a.low ^ b.low) + bit_count(a.high ^ b.high)) <= a.n + abs(b.n)
    AND 5 * least(a.n, abs(b.n)) >= 4 * greatest(a.n, abs(b.n))"""


def _beside(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= SMALL else df


def _word_sets(docs: DataFrame) -> DataFrame:
    """(first, words, exact, low, high): distinct word sets of the lines, and where each occurs first; ``exact`` is null for long ones.

    ``low`` and ``high`` are the signature: every word flips one of their bits, so sets differ in at least as many words as bits.
    """
    lines = docs.select("id", F.posexplode(F.split("text", "\n")).alias("line", "content")).where(
        F.rlike("content", F.lit(WORDED)))
    low, high = docs.agg(F.min("id"), F.max("id")).first()
    # Comparing decimals takes several times as long.
    kind = "long" if low is None or -IDS <= low and high < IDS else "decimal(38,0)"
    place = (F.col("id").cast(kind) * F.lit(LINES) + F.col("line")).cast(kind)
    # Splitting at a plain space is much faster than at a pattern.
    other = " OR ".join(f"contains(content, char({code}))" for code in (9, 11, 12, 13))
    split = rf"if({other}, split(lower(content), '\\s'), split(lower(content), ' '))"

    def hashed(by):
        return F.expr(f"sort_array(array_distinct(transform(array_remove({split}, ''), w -> {by})))")

    sets = lines.select("content", place.alias("place"), hashed("hash(w) & 2147483647").alias("words"))
    short = F.when(F.size("words") <= SHORT, hashed("xxhash64(w)"))
    distinct = sets.select("place", "words", short.alias("exact")).groupBy("words", "exact").agg(F.min("place").alias("first"))
    flipped = "aggregate(words, 0L, (bits, w) -> if(w & 64 = {}, bits ^ shiftleft(1L, w), bits))"
    return distinct.select("first", "words", "exact", F.expr(flipped.format(0)).alias("low"), F.expr(flipped.format(64)).alias("high"))


def _commonness(sets: DataFrame) -> Column:
    """An array with, for each slot of word hashes, the logarithm of how many sets hold such a word, above 32 free bits."""
    words = sets.select(F.explode("words").alias("word")).select(F.expr(f"cast(word & {SLOTS - 1} as bigint)").alias("slot"))
    every = sets.sparkSession.range(SLOTS).select(F.col("id").alias("slot"))  # so that no slot is absent
    cells = words.union(every).groupBy("slot").agg(F.shiftleft(F.round(4 * F.log(F.count("*"))).cast("long"), 32).alias("n"))
    # Slots are put in order block by block, so that no task sorts them all.
    blocks = cells.groupBy(F.expr("slot div 1024").alias("block")).agg(F.sort_array(F.collect_list(F.struct("slot", "n")))["n"].alias("n"))
    return blocks.agg(F.flatten(F.sort_array(F.collect_list(F.struct("block", "n")))["n"])).scalar()


def _near_earliest(sets: DataFrame) -> DataFrame:
    """(a, b): ids of sets and of the earliest set with the same two lowest, next to lowest or highest words.

    Words are hashes, so these are random words of a set, which near copies mostly share.
    """
    ends = F.array(F.slice("words", 1, 2), F.slice("words", -2, 2), F.slice("words", 3, 2))
    own = ["id", "first", F.size("words").alias("n"), "low", "high"]
    keys = sets.where(F.size("words") > 1).select(*own, F.posexplode(ends).alias("end", "pair")).where(F.size("pair") == 2).withColumn(
        "pair", F.shiftleft(F.col("pair")[0].cast("long"), 32) + F.col("pair")[1])
    earliest = keys.groupBy("end", "pair").agg(F.min("first").alias("head"), F.max("first").alias("last")).where("head < last")
    met = keys.join(earliest, ["end", "pair"]).where("first > head").select("id", "n", "low", "high", "head").distinct()
    a, b = met.alias("a"), sets.select(*own).alias("b")
    return a.join(b, F.expr(f"a.head = b.first AND {MAY_MATCH}")).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def _candidates(sets: DataFrame, gone: DataFrame) -> DataFrame:
    """(a, b): ids of sets that may match an earlier one, without those in ``gone``, and of the earlier ones."""
    # The table is read inside the lambda. Were it a column of the rows that are exploded, each would get a copy.
    # A set in ``gone`` has its size negated: it still removes later lines, but fails the length filter as ``a``.
    ranked = sets.join(gone.withColumn("gone", F.lit(True)), "id", "left").select(
        "id", "first", "words", "low", "high", "gone", _commonness(sets).alias("common")).select(
        "id", "first", F.expr("if(gone, -size(words), size(words))").alias("n"), "low", "high", F.expr(f"""
            slice(sort_array(transform(words, w -> coalesce(common[w & {SLOTS - 1}] | w, 0L))),
                  1, size(words) - cast(ceil(size(words) * 4 / 5) as int) + 1)""").alias("rare"))
    # No list is empty. A plain explode would first test that, and build each list twice.
    posts = ranked.select("id", "first", "n", "low", "high", F.posexplode_outer("rare").alias("at", "word"))
    a, b = posts.alias("a"), posts.alias("b")
    return a.join(b, F.expr(f"""
        a.word = b.word AND {MAY_MATCH} AND a.first > b.first
        AND 9 * least(a.n - a.at, abs(b.n) - b.at) >= 4 * (a.n + abs(b.n))""")).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def _matching(pairs: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """(id): the sets ``a`` of the pairs whose words match those of ``b``; written to ``folder``."""
    pairs.write.parquet(f"{folder}-pairs")
    pairs = sets.sparkSession.read.parquet(f"{folder}-pairs")
    n = pairs.count()
    met = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sides = sets.join(_beside(met, 2 * n), "id", "left_semi")
    one = pairs.join(sides.select(F.col("id").alias("a"), F.col("words").alias("wa"), F.col("exact").alias("xa")), "a")
    both = one.join(sides.select(F.col("id").alias("b"), F.col("words").alias("wb"), F.col("exact").alias("xb")), "b")
    shared = F.when(F.col("xa").isNotNull() & F.col("xb").isNotNull(), F.size(F.array_intersect("xa", "xb"))).otherwise(
        F.size(F.array_intersect("wa", "wb")))
    alike = 9 * shared >= 4 * (F.size("wa") + F.size("wb"))
    both.where(alike).select(F.col("a").alias("id")).distinct().write.parquet(folder)
    found = sets.sparkSession.read.parquet(folder)
    return _beside(found, found.count())


def first_lines(docs: DataFrame) -> DataFrame:
    """(id, line): the lines of (id, text) that hold words, without an equal or matching line before them."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "line-dedup")
    _word_sets(docs).select(F.monotonically_increasing_id().alias("id"), "*").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    copies = _matching(_near_earliest(sets), sets, f"{folder}/copies")
    others = _matching(_candidates(sets, copies), sets, f"{folder}/others")
    line = F.pmod(F.col("first"), F.lit(LINES))
    return sets.select("id", "first").join(copies, "id", "left_anti").join(others, "id", "left_anti").select(
        ((F.col("first") - line) / LINES).cast("long").alias("id"), line.cast("int").alias("line"))


def dedupe_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep_emptied: bool = True) -> DataFrame:
    """The documents without lines that match an earlier line, with all their columns.

    Earlier means a smaller document id, then a smaller line number; a line goes if any earlier
    line matches it, whether or not that one stays. Short lines count like any other, so nothing
    is left of a copied document; blank lines stay. A document that loses all its words comes back
    with empty text, or not at all unless ``keep_emptied``. Null and empty texts and documents
    without id are returned as they are. Rows that share an id are treated as one document, so a
    line that either of them may keep stays in both.
    """
    firsts = first_lines(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL"))
    folder, (key, own, split, new) = run_dir(docs.sparkSession, "first-lines"), unused(docs, "_id", "_own", "_lines", "_text")
    firsts.groupBy("id").agg(F.collect_set("line").alias("own")).select(F.col("id").alias(key), F.col("own").alias(own)).write.parquet(folder)
    kept = docs.sparkSession.read.parquet(folder)
    size = kept.agg(F.sum(F.size(own) + 4)).first()[0] or 0
    lines = F.col(split)  # split once per document
    blank = F.filter(F.transform(lines, lambda l, i: F.when(F.rlike(l, F.lit(WORDED)), F.lit(-1)).otherwise(i)), lambda i: i >= 0)
    places = F.sort_array(F.concat(blank, F.coalesce(own, F.array().cast("array<int>"))))
    text = F.array_join(F.transform(F.array_distinct(places), lambda i: F.get(lines, i)), "\n")
    text = F.when(F.rlike(text, F.lit(WORDED)), text).otherwise(F.lit(""))
    joined = docs.join(_beside(kept, size), docs[id_col].cast("long") == kept[key], "left").withColumn(split, F.split(text_col, "\n"))
    unchanged = F.col(text_col).isNull() | F.col(id_col).isNull()
    # Exploding a list of one text or none builds each text once; a filter after it would build it again.
    stays = lambda t: F.lit(keep_emptied) | F.coalesce((t != "") | ~F.rlike(text_col, F.lit(WORDED)), F.lit(True))
    out = joined.select("*", F.explode(F.filter(F.array(F.when(unchanged, F.col(text_col)).otherwise(text)), stays)).alias(new))
    return out.select(*[F.col(new).alias(c) if c == text_col else F.col(c) for c in docs.columns])


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a folder without repeated lines, such as boilerplate and copied passages."""
    return dedupe_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
