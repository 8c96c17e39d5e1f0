"""Token ids of a corpus in ORC files.

One row per document, in ascending id order across and within files. ORC stores the id lists
with integer run-length encoding in stripes that tasks read independently; row indexes and a
Bloom filter on ``doc_id`` let a reader of few documents skip the other stripes and rows.

Encoding uses the tokenizers library. Byte-level pre-tokenization always cuts before a single
space between two other characters, so texts are cut there first and each distinct word is
encoded once per worker.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quotelake.llm.worker_cache import worker_cache
from quotelake.session import run_dir

MAX_CACHED_WORDS = 600_000
LONGEST_CACHED = 64
SCHEMA = "doc_id long, ids array<int>"
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


class WordEncoder:
    """Ids of texts as 32-bit bytes (little-endian, as machines that run Spark are)."""

    CUT = re.compile(r"(?<=\S) (?=\S)")
    WHITE = [c for c in map(chr, range(0x3001)) if c.isspace()]
    #: How the tokenizer cuts ASCII text before merging.
    PIECES = re.compile(r"""'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^ \t-\rA-Za-z0-9]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+""")
    #: The vocabulary writes ASCII control characters and the space as characters from U+0100 on.
    VISIBLE = {i: 0x100 + i for i in range(33)} | {127: 0x121}

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.merge = self.tokenizer.model.tokenize

    def words(self, text: str | None) -> list[str]:
        """The text cut at every single space between two characters that aren't white space."""
        if not text:
            return []
        # Looking for single characters is far quicker than the pattern, which few texts need.
        uneven = text[0] == " " or text[-1] == " " or any(
            c in text and (c + " " in text or " " + c in text) for c in self.WHITE)
        return self.CUT.split(text) if uneven else text.split(" ")

    def ids(self, part: str, known: dict[str, bytes]) -> bytes:
        """Ids of a part of a text that begins where the tokenizer cuts.

        ASCII parts are cut here and each piece goes straight to the library's merging, which
        costs a third of its full way through normalising, cutting and tracking offsets.
        """
        if not part.isascii():
            return array("I", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()
        out = []
        for piece in self.PIECES.findall(part):
            # Words are known without the space before them; other pieces get one more.
            key = piece[1:] if piece[0] == " " != piece[1:2] else " " + piece
            found = known.get(key)
            if found is None:
                found = array("I", [t.id for t in self.merge(piece.translate(self.VISIBLE))]).tobytes()
                if len(piece) <= LONGEST_CACHED:
                    known[key] = found
            out.append(found)
        return b"".join(out)

    def encode(self, texts: list[str | None], known: dict[str, bytes]) -> list[list[bytes]]:
        """For each text the ids of its words; ``known`` remembers those of earlier words.

        All words but a text's first are looked up without the space before them. Long words,
        such as whole texts in scripts without spaces, aren't remembered.
        """
        def spaced(word: str) -> bytes:
            found = self.ids(" " + word, known)
            if len(word) <= LONGEST_CACHED:
                known[word] = found
            return found

        get, out = known.get, []
        for text in texts:
            first, *others = self.words(text) or [""]
            out.append([self.ids(first, known), *[get(w) or spaced(w) for w in others]])  # no word is without ids
        return out


def read_tokenizer(tokenizer_dir: str | None) -> str:
    """The byte-level tokenizer definition of a folder, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 2) -> None:
    """Writes (doc_id, ids) of every row as ORC; each document's ids end with ``end_id``.

    Null text counts as empty and gives only ``end_id``. An empty table gives an empty folder
    of files with the same schema.
    """
    import pyarrow as pa

    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # as large as its file
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        encoder = WordEncoder(shared.value)
        for b in batches:
            texts, ids = b.column("text"), b.column("doc_id")
            for at in range(0, len(texts), 1000):
                rows = encoder.encode(texts[at:at + 1000].to_pylist(), worker_cache("word-ids", MAX_CACHED_WORDS, MAX_CACHED_WORDS // 2))
                data = [b"".join(r) + end for r in rows]
                offsets = np.concatenate([[0], np.cumsum([len(d) // 4 for d in data])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(data), "<i4")))
                yield pa.RecordBatch.from_arrays([ids[at:at + 1000], lists], ["doc_id", "ids"])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    (ordered.sortWithinPartitions("doc_id").mapInArrow(encode, SCHEMA).write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, ids) of a folder written by ``write_token_files``."""
    return spark.read.schema(SCHEMA).orc(path)


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each stored document.

    ``start`` is the number of ids of all documents before it. Each file is summed up on its
    own; only one total per file is ordered in one place.
    """
    import pyarrow as pa

    def digest(batches):
        for b in batches:
            lists = b.column("ids")
            at, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            crc = [zlib.crc32(values[i:j]) for i, j in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [b.column("file"), b.column("doc_id"), pa.array(np.diff(at).astype(np.int64)), pa.array(crc, pa.int64())],
                ["file", "doc_id", "n_tokens", "ids_crc32"])

    rows = read_token_files(spark, path).select(F.col("_metadata.file_name").alias("file"), "doc_id", "ids").mapInArrow(
        digest, "file string, doc_id long, n_tokens long, ids_crc32 long")
    own = path.rstrip("/") + "-index"
    rows.write.parquet(own)
    rows = spark.read.parquet(own)
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first"))
    before = F.coalesce(F.sum("n").over(W.orderBy("first").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    inside = F.coalesce(F.sum("n_tokens").over(W.partitionBy("file").orderBy("doc_id").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    return rows.withColumn("inside", inside).join(totals.select("file", before.alias("before")), "file").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                         path: str | None = None) -> DataFrame:
    """Writes the token ids of all documents and returns the index read back from the files."""
    path = path or run_dir(spark, "token-ids")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, read_tokenizer(tokenizer_dir))
    return token_file_index(spark, path)
