"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a document's word
shingles. Fingerprints within two bits are linked. Covering LSH (Pagh, SODA 2016) finds them
without misses: every bit position gets a non-zero vector over GF(2) of three components, and
table v, for each of the seven non-zero v, keeps the positions whose vector has an odd inner
product with v. Two differing positions span at most two dimensions, so some v is orthogonal
to both, and in that table the two fingerprints are equal.

Pairs are never listed. Fingerprints that meet another one in a table are grouped by the
fingerprints one flip away: two members of such a group differ in two bits at most, any two
fingerprints within two bits share such a group, and no group can exceed 65 members.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.components import connected_components
from quotelake.llm.columns import unused
from quotelake.session import cut_lineage

BITS, RADIUS = 64, 2
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Shingles hashed at a time, so that a very long text needs little memory.
CHUNK = 1 << 16


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The unsigned fingerprint; 0 for null or wordless text.

    Words are parted by ASCII white space and lower-cased in A-Z only. Shingles count as often
    as they occur; a text shorter than a shingle is one shingle.
    """
    import xxhash

    tokens = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not tokens:
        return 0
    n, ones, hashed = max(1, len(tokens) - words + 1), np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, n, CHUNK):
        part = tokens[at:at + min(CHUNK, n - at) + words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(words)))) if n > 1 or len(part) == words else [b" ".join(part)]
        h = np.fromiter((hashed(s, seed) for s in shingles), np.dtype("<u8"))
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text",
                 also: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, fp): fingerprints as signed longs, one row per document, and the whole-number columns ``also``."""
    def hashed(batches):
        for b in batches:
            fp = np.array([fingerprint(t, words) for t in b.text], np.uint64)
            yield pd.DataFrame({"doc_id": b.doc_id, "fp": fp.view(np.int64), **{c: b[c] for c in also}})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *also).mapInPandas(
        hashed, ", ".join(f"{c} long" for c in ("doc_id", "fp", *also)))


def covering_masks(bits: int = BITS) -> list[int]:
    """The seven bit masks, as signed longs, of which one misses any two given positions."""
    odd = [sum(1 << i for i in range(bits) if ((i % 7 + 1) & v).bit_count() % 2) for v in range(1, 8)]
    return [m - (1 << 64) if m >> 63 else m for m in odd]


def linked_fingerprints(fps: DataFrame) -> DataFrame:
    """(a, b): links between the ``rep`` ids of distinct fingerprints (fp, rep) that connect all within two bits."""
    masks = F.array(*[F.lit(m) for m in covering_masks()])
    tables = fps.select("fp", "rep", F.posexplode(masks).alias("v", "mask")).select(
        "fp", "rep", "v", F.col("fp").bitwiseAND(F.col("mask")).alias("key"))
    shared = tables.groupBy("v", "key").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    met = tables.join(shared, ["v", "key"], "left_semi").select("fp", "rep").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(BITS)])
    near = met.select("rep", F.explode(F.transform(flips, lambda f: F.col("fp").bitwiseXOR(f))).alias("centre"))
    groups = near.groupBy("centre").agg(F.min("rep").alias("a"), F.collect_set("rep").alias("members"))
    return groups.where(F.size("members") > 1).select("a", F.explode("members").alias("b")).where("a < b").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id): the document's fingerprint in hex and its group.

    ``component_id`` is the smallest document id reachable by links between fingerprints that
    differ in at most two bits. Null, empty and wordless texts have fingerprint zero and are
    linked like any other. One row per input row; ids are whole numbers.
    """
    fps = cut_lineage(fingerprints(docs, words, id_col, text_col))
    reps = fps.groupBy("fp").agg(F.min("doc_id").alias("rep"))
    groups = connected_components(linked_fingerprints(reps))
    named = reps.join(groups, reps["rep"] == groups["node"], "left").select(
        "fp", F.coalesce("component", "rep").alias("component_id"))
    return fps.join(named, "fp").select(
        F.col("doc_id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """One document of each group, with all its columns: that with the smallest id.

    Rows without id come last. Among rows with equal or missing ids a hash of the text decides,
    and of rows with the same id and text any one stays.
    """
    row = F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text")
    last, (key,) = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)), unused(docs, "_key")
    fps = cut_lineage(fingerprints(docs.select(last.alias("doc_id"), "text", row.alias("key")), words, also=("key",)))
    # Groups are named by a fingerprint, since ids can be missing or shared.
    firsts = fps.groupBy("fp").agg(F.min(F.struct("doc_id", "key")).alias("first"))
    groups = connected_components(linked_fingerprints(firsts.select("fp", F.col("fp").alias("rep"))))
    kept = firsts.join(groups, firsts["fp"] == groups["node"], "left").groupBy(F.coalesce("component", "fp")).agg(
        F.min("first")["key"].alias(key))
    repeated = fps.groupBy(F.col("key").alias(key)).count().where("count > 1")
    keyed = docs.withColumn(key, row)
    once = keyed.join(kept.join(repeated, key, "left_anti"), key, "left_semi")
    more = keyed.join(kept.join(repeated, key, "left_semi"), key, "left_semi").dropDuplicates([key])
    return once.unionByName(more).drop(key)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents of a folder."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
