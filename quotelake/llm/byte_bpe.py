"""Byte-level byte-pair encoding and decoding in two tiers.

Most pre-tokens are vocabulary entries themselves: a minimal perfect hash finds their rank
with one probe and no stored keys besides the vocabulary. The others are merged from single
bytes: a heap yields the adjacent pair of lowest rank, leftmost first, over a linked list of
parts, so a pre-token of n bytes takes O(n log n) steps however long it is.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.worker_cache import worker_cache

#: How texts of this vocabulary family are cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_CACHED_CHUNKS = 500_000


def read_ranks(path: str) -> list[bytes]:
    """Token bytes in rank order from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """Minimal perfect hash of distinct keys: n keys fill n slots.

    Keys are dealt into small buckets. The largest buckets choose first, trying seeds until all
    their keys fall on free slots; single keys take the slots left over.
    """

    def __init__(self, keys: list[bytes]):
        import xxhash

        self.digest, self.n = xxhash.xxh3_64_intdigest, len(keys)
        self.seeds, self.slots = [0] * (self.n // 3 + 1), [-1] * self.n
        buckets: list[list[int]] = [[] for _ in self.seeds]
        for i, key in enumerate(keys):
            buckets[self.digest(key) % len(buckets)].append(i)
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        for b in order:
            if len(buckets[b]) < 2:
                break
            seed = 1
            while True:
                at = [self.digest(keys[i], seed) % self.n for i in buckets[b]]
                if len(set(at)) == len(at) and all(self.slots[s] < 0 for s in at):
                    break
                seed += 1
            self.seeds[b] = seed
            for s, i in zip(at, buckets[b]):
                self.slots[s] = i
        free = (s for s, i in enumerate(self.slots) if i < 0)
        for b in order:
            if len(buckets[b]) == 1:
                slot = next(free)
                self.seeds[b], self.slots[slot] = -slot - 1, buckets[b][0]

    def candidate(self, key: bytes) -> int:
        """Index of the only key that ``key`` can equal."""
        seed = self.seeds[self.digest(key) % len(self.seeds)]
        return self.slots[-seed - 1 if seed < 0 else self.digest(key, seed) % self.n]


class ByteBpe:
    """Encodes pre-tokens and texts to ranks, and decodes ranks to bytes."""

    def __init__(self, tokens: list[bytes], table: PerfectHash, pattern: str = SPLIT_PATTERN):
        import regex

        self.tokens, self.table, self.pieces = tokens, table, regex.compile(pattern)
        self.rank = {t: i for i, t in enumerate(tokens)}.get  # of parts while merging

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ranks of one pre-token."""
        whole = self.table.candidate(piece)
        if self.tokens[whole] == piece:
            return [whole]
        return self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Ranks of what is left of single bytes after all merges."""
        n = len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))  # a part runs from its index to after[index]
        heap: list[tuple[int, int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and (mid := after[left]) < n and (r := self.rank(piece[left:after[mid]])) is not None:
                heapq.heappush(heap, (r, left, mid, after[mid]))

        for i in range(n - 1):
            offer(i)
        while heap:
            _, left, mid, end = heapq.heappop(heap)
            if before[left] == -2 or after[left] != mid or before[mid] == -2 or after[mid] != end:
                continue  # one of the two parts has been merged since
            after[left], before[mid] = end, -2
            if end < n:
                before[end] = left
            offer(left)
            offer(before[left])
        out, at = [], 0
        while at < n:
            out.append(self.rank(piece[at:after[at]]))
            at = after[at]
        return out

    def encode(self, text: str, known: dict[str, tuple[int, ...]]) -> list[int]:
        """Ranks of a text; ``known`` remembers those of earlier pre-tokens."""
        pieces = self.pieces.findall(text)
        for p in set(pieces).difference(known):
            known[p] = tuple(self.encode_piece(p.encode("utf-8", "surrogatepass")))
        return list(chain.from_iterable(map(known.__getitem__, pieces)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_and_decode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) per row: digests of the ids and of the decoded bytes.

    ``ids_sha256`` is taken over the decimal ids joined by single spaces. Null counts as empty
    text, which has no tokens.
    """
    tokens = read_ranks(ranks_file)
    shared = docs.sparkSession.sparkContext.broadcast((tokens, PerfectHash(tokens)))  # as large as its file
    name = f"bpe-{os.path.basename(ranks_file)}-{len(tokens)}"

    def digests(batches):
        bpe = ByteBpe(*shared.value)
        decimal = list(map(str, range(len(bpe.tokens))))
        for b in batches:
            rows = []
            for text in b.text:
                ids = bpe.encode(text or "", worker_cache(name, MAX_CACHED_CHUNKS))
                rows.append((len(ids), hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids)).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", b.id.to_numpy())
            yield out

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_byte_bpe(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and decoded bytes, to check an encoding across versions."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_and_decode(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
