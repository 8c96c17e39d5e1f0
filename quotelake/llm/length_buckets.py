"""Packing documents into batches of similar length.

A batch is padded to its bucket's length, so the choice of bucket boundaries decides how many
tokens are wasted. Dynamic programming over the length histogram of the whole corpus finds the
boundaries with the least padding. Inside each bucket, documents form batches within a token
budget.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quotelake.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from quotelake.session import cut_lineage

#: Lengths are padded to a multiple of this; it also bounds the histogram to MAX_LENGTH / ALIGN cells.
ALIGN = 8
MAX_LENGTH = 32_768
#: Documents of a bucket that are put in order together.
GROUP = 8_192


def count_document_tokens(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, n_tokens) under a byte-level vocabulary given by ranks; null and empty texts have 0."""
    shared = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(read_ranks(ranks_file))})  # as large as its file

    def count(batches):
        import tiktoken

        encode = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=shared.value, special_tokens={}).encode_ordinary
        for b in batches:
            yield pd.DataFrame({"doc_id": b.doc_id, "n_tokens": [len(encode(t)) if t else 0 for t in b.text]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(count, "doc_id long, n_tokens long")


def best_boundaries(lengths: list[int], counts: list[int], n_buckets: int) -> list[int]:
    """The at most ``n_buckets`` ascending boundaries that pad the fewest tokens.

    ``lengths`` ascend. A document is padded to the smallest boundary not below its length; the
    last boundary is the greatest length. Among equals the lower boundary is taken.
    """
    if not lengths:
        return []
    size = np.asarray(lengths, float)
    docs = np.concatenate([[0.0], np.cumsum(counts)])
    cost, back = np.concatenate([[0.0], size * docs[1:]]), []  # slots of the first j lengths, with one bucket
    back.append(np.zeros(len(size) + 1, int))
    for _ in range(1, min(n_buckets, len(size))):
        new, cut = cost.copy(), np.zeros(len(size) + 1, int)
        for j in range(1, len(size) + 1):
            total = cost[:j] + size[j - 1] * (docs[j] - docs[:j])
            cut[j] = int(total.argmin())
            new[j] = total[cut[j]]
        cost = new
        back.append(cut)
    out, j = [], len(size)
    for cut in reversed(back):
        if j:
            out.append(int(lengths[j - 1]))
            j = int(cut[j])
    return out[::-1]


def pack(lengths: DataFrame, n_buckets: int = 16, token_budget: int = 65_536, max_length: int = MAX_LENGTH) -> DataFrame:
    """(doc_id, n_tokens, bucket_length, batch_id) for every row of (doc_id, n_tokens).

    Every row of a batch is padded to ``bucket_length``, and a batch holds as many rows as fit
    into ``token_budget``, one at least. A document over ``max_length`` tokens is a batch of its
    own. Empty documents count as length one. Large buckets are ordered in groups of about
    ``GROUP`` documents by a hash of their id, each of which may end in one batch that isn't full.
    """
    rows = lengths.withColumn("padded", F.ceil(F.greatest("n_tokens", F.lit(1)) / ALIGN) * ALIGN)
    cells = rows.where(F.col("padded") <= max_length).groupBy("padded").agg(F.count("*").alias("n")).orderBy("padded").collect()
    size, count = [r.padded for r in cells], [r.n for r in cells]
    bounds = best_boundaries(size, count, n_buckets)
    bucket, groups = F.col("padded"), F.lit(1)
    for low, high in reversed(list(zip([0, *bounds], bounds))):
        n = sum(c for s, c in zip(size, count) if low < s <= high)
        inside = F.col("padded") <= high
        bucket, groups = F.when(inside, F.lit(high)).otherwise(bucket), F.when(inside, F.lit(-(-n // GROUP))).otherwise(groups)
    mixed = F.xxhash64("doc_id")
    rows = rows.withColumn("bucket_length", bucket.cast("long")).withColumn("part", F.pmod(mixed, groups.cast("long")))
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.col("bucket_length")))
    place = F.row_number().over(W.partitionBy("bucket_length", "part").orderBy(mixed, "doc_id")) - 1
    return rows.withColumn("batch", F.floor(place / per_batch)).select(
        "doc_id", "n_tokens", "bucket_length", F.concat_ws("-", "bucket_length", "part", "batch").alias("batch_id"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Batches of the documents of a table by their token counts.

    ``tokenizer_dir`` holds the vocabulary and is by default the folder that TOKENIZER_DIR names.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(cut_lineage(count_document_tokens(docs, ranks)))


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches of all documents of a folder with the least padding."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
