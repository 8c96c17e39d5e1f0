"""Story threads: connected groups of headlines whose word sets overlap strongly.

Two sets of a and b words have a Jaccard similarity of at least num/den exactly if they share
num * (a + b) / (num + den) words. So they are similar exactly if they have a subset of that
size in common. Every set lists its subsets of the sizes that can decide this, and within
the sets that hold a subset, each one similar enough by size is linked to the smallest. That
leaves the same threads as all similar pairs would, as whoever is similar to a larger set by
this subset is similar to the smallest one too; but the links grow with the sets, not with
their pairs, however small the vocabulary.

The subsets of long sets are too many. Pairs with such a set are found with prefix filtering
(the set-similarity join of Vernica, Carey and Li, SIGMOD 2010): tokens are ordered globally
from rare to common, and similar sets must share a token among the first
n - ceil(t*n) + 1 tokens of each. All bounds use integer arithmetic.

Word sets and subsets are told apart by 64-bit hashes. Threads are the connected components of
the links (see ``operators.components``).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.text import normalize_title, word_tokens
from quotelake.operators.components import connected_components
from quotelake.session import cut_lineage

# Sets of more words are compared pair by pair; one of 12 words has up to about 800 subsets to list.
LONGEST_LISTED = 12
# Subset words held at a time while a task lists subsets.
LISTED_AT_ONCE = 1_000_000


def thread_nodes(records: DataFrame, min_tokens: int = 3) -> DataFrame:
    """(norm, toks): distinct normalised titles with at least ``min_tokens`` distinct tokens."""
    titles = records.where(F.col("title").isNotNull()).select("title").distinct()
    norms = titles.select(normalize_title(F.col("title")).alias("norm"))
    norms = norms.where(F.col("norm") != "").distinct()
    toks = norms.withColumn("toks", F.array_distinct(word_tokens(F.col("norm"))))
    return toks.where(F.size("toks") >= min_tokens)


def shared_sizes(n: int, num: int, den: int) -> list[int]:
    """How many words a set of ``n`` words must share with a similar one, for each size that one can have."""
    others = range(-(-num * n // den), den * n // num + 1)
    return sorted({-(-num * (n + other) // (num + den)) for other in others})


def list_subsets(sets: DataFrame, num: int, den: int, most_left_out: int) -> DataFrame:
    """(subset, k, n, node): the deciding subsets of k words of each set (node, words) of n words.

    ``words`` holds a hash per word, and a subset is known by their sum. Subsets that leave out
    more than ``most_left_out`` words are not listed.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, words = (batch.column(c) for c in ("node", "words"))
            node, sizes = node.to_numpy(), words.value_lengths().to_numpy()
            starts, flat = np.cumsum(sizes) - sizes, words.flatten().to_numpy()
            for n in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == n)
                for k in shared_sizes(n, num, den):
                    if n - k > most_left_out:
                        continue
                    left_out = np.array(list(combinations(range(n), n - k)), dtype=np.int64)
                    step = max(1, LISTED_AT_ONCE // (len(left_out) * (n - k + 1)))
                    for some in (rows[i:i + step] for i in range(0, len(rows), step)):
                        hashes = flat[starts[some][:, None] + np.arange(n)]
                        subset = (hashes.sum(axis=1)[:, None] - hashes[:, left_out].sum(axis=2)).ravel()
                        yield pa.RecordBatch.from_arrays([
                            pa.array(subset), pa.array(np.full(len(subset), k, np.int8)),
                            pa.array(np.full(len(subset), n, np.int8)), pa.array(np.repeat(node[some], len(left_out))),
                        ], ["subset", "k", "n", "node"])

    return sets.select("node", "words").mapInArrow(listed, "subset long, k byte, n byte, node long")


def subset_links(sets: DataFrame, num: int, den: int, most_left_out: int = LONGEST_LISTED) -> DataFrame:
    """(a, b): links between the nodes of similar sets, enough of them to connect all that are similar by a listed subset."""
    holders = Window.partitionBy("subset", "k").orderBy("n", "node")
    links = list_subsets(sets, num, den, most_left_out).select(
        "k", "n", F.col("node").alias("a"), F.first("n").over(holders).alias("least"), F.first("node").over(holders).alias("b"))
    similar = F.lit(num) * (F.col("n").cast("int") + F.col("least")) <= F.lit(num + den) * F.col("k").cast("int")
    return links.where((F.col("a") != F.col("b")) & similar).select("a", "b")


def similar_pairs(nodes: DataFrame, num: int = 3, den: int = 5, longer_than: int = 0) -> DataFrame:
    """(a, b): all pairs of sets (node, toks) with Jaccard(toks_a, toks_b) >= num/den whose larger set has more than ``longer_than`` words.

    Two bounds reject most candidates before any array work. At positions i and j of the first
    shared token, at most 1 + min(n_a-1-i, n_b-1-j) tokens can be shared, and the similarity needs
    an overlap of at least t / (1 + t) * (n_a + n_b). And each token that only one set has flips a
    bit of its signature, so signatures of similar sets differ in few bits.
    """
    nodes = nodes.where(F.lit(den) * F.size("toks") > F.lit(num * longer_than))
    pairs = nodes.select("node", F.explode("toks").alias("tok"))
    freq = pairs.groupBy("tok").agg(F.count("*").alias("df"))
    ordered = pairs.join(freq, "tok").groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("df", "tok"))).alias("_o")
    )
    n = F.size("_o")
    need = (F.lit(num) * n + F.lit(den - 1)) / F.lit(den)
    prefix_len = n - F.floor(need).cast("int") + 1
    sets = cut_lineage(ordered.select("node", n.alias("n"), F.col("_o.tok").alias("toks"), prefix_len.alias("len"), F.expr(
        "aggregate(_o.tok, 0L, (bits, t) -> bits ^ shiftleft(1L, hash(t) & 63))").alias("bits")))
    keyed = sets.select("node", "n", "bits", F.posexplode(F.slice("toks", F.lit(1), F.col("len"))).alias("pos", "ptok"))
    # A frequent word's sets are parted by size: each looks for partners of its own size and of the smaller ones it can match.
    smaller = F.sequence(F.ceil(F.lit(num) * F.col("n") / F.lit(den)).cast("int"), F.col("n"))
    left = keyed.where(F.col("n") > longer_than).select(
        *[F.col(c).alias(f"a_{c}") for c in ("node", "n", "bits", "pos")], "ptok", F.explode(smaller).alias("size"))
    right = keyed.select(*[F.col(c).alias(f"b_{c}") for c in ("node", "n", "bits", "pos")], "ptok", F.col("n").alias("size"))
    a_n, b_n = F.col("a_n"), F.col("b_n")
    reach = F.lit(1) + F.least(a_n - F.lit(1) - F.col("a_pos"), b_n - F.lit(1) - F.col("b_pos"))
    position_ok = F.lit(num + den) * reach >= F.lit(num) * (a_n + b_n)
    bits_ok = F.lit(num + den) * F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= F.lit(den - num) * (a_n + b_n)
    once = (a_n > b_n) | (F.col("a_node") < F.col("b_node"))
    cand = left.join(right, ["ptok", "size"]).where(once & position_ok & bits_ok).select("a_node", "b_node", "ptok")
    for side in "ab":
        cand = cand.join(sets.select(*[F.col(c).alias(f"{side}_{c}") for c in ("node", "n", "toks")]), f"{side}_node")
    shared = F.array_intersect("a_toks", "b_toks")  # in the common order, so a pair's first shared word comes first
    inter = F.size(shared)
    union = F.col("a_n") + F.col("b_n") - inter
    return cand.where((shared[0] == F.col("ptok")) & (F.lit(den) * inter >= F.lit(num) * union)).select(
        F.col("a_node").alias("a"), F.col("b_node").alias("b")
    )


def _grouped(sets: DataFrame, links: DataFrame) -> DataFrame:
    """The sets with each node replaced by the component that the links put it in."""
    return sets.join(connected_components(links), "node", "left").withColumn("node", F.coalesce("component", "node")).drop("component")


def story_threads(records: DataFrame, num: int = 3, den: int = 5, min_tokens: int = 3) -> DataFrame:
    """(norm, thread_id, thread_size): each title's thread, named after the thread's smallest title."""
    # Titles with equal word sets are one node.
    nodes = cut_lineage(thread_nodes(records, min_tokens).withColumn("node", F.xxhash64(F.array_sort("toks"))))
    sets = nodes.dropDuplicates(["node"]).select("node", "toks")
    short = sets.where(F.size("toks") <= LONGEST_LISTED).select(
        "node", F.col("node").alias("id"), F.transform("toks", lambda t: F.xxhash64(t)).alias("words"))
    # Sets that differ in a word or two are grouped first, so that the many other subsets only tell which groups belong together.
    near = subset_links(short, num, den, most_left_out=1).groupBy("a").agg(F.min("b").alias("b"))
    short = cut_lineage(_grouped(short, near))
    links = subset_links(short, num, den).distinct().unionByName(short.select(F.col("id").alias("a"), F.col("node").alias("b")))
    if not nodes.where(F.size("toks") > LONGEST_LISTED).isEmpty():
        links = links.unionByName(similar_pairs(sets, num, den, longer_than=LONGEST_LISTED))
    labels = cut_lineage(_grouped(nodes.select("norm", "node"), links))
    threads = labels.groupBy("node").agg(F.min("norm").alias("thread_id"), F.count("*").alias("thread_size"))
    return labels.join(threads, "node").select("norm", "thread_id", "thread_size")
