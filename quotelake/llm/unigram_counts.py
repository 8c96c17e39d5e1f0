"""Token counts under a unigram vocabulary, without making the tokens.

A unigram tokenizer splits text into the pieces with the greatest sum of scores. An
Aho-Corasick automaton lists every vocabulary piece in a word in one pass, and dynamic
programming over the word's positions carries only the best score and its piece count.
Ties go to the piece that starts first, as in the tokenizer, and sums are in double
precision. Characters outside the vocabulary cost the least score minus ten and count one
token per UTF-8 byte.
"""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.worker_cache import worker_cache

#: Marks the start of a word, in place of the space before it.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0
MAX_CACHED_WORDS = 1_000_000


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """(piece, score) of a SentencePiece model file, without control, unknown, unused and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not any(f(i) for f in special)]


class PieceCounter:
    """Counts the pieces of words and texts."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY

    def word(self, word: str) -> int:
        """Number of pieces of the best split."""
        n = len(word)
        ending: list[list] = [[] for _ in range(n)]
        for end, match in self.automaton.iter(word):  # the longest, which starts first, comes first
            ending[end].append(match)
        score, count = [0.0] * (n + 1), [0] * (n + 1)
        for end in range(n):
            best, pieces, single = None, 0, False
            for size, value in ending[end]:
                total = score[end + 1 - size] + value
                single = single or size == 1
                if best is None or total > best:
                    best, pieces = total, count[end + 1 - size] + 1
            if not single and (best is None or score[end] + self.unknown > best):
                best, pieces = score[end] + self.unknown, count[end] + len(word[end].encode("utf-8", "surrogatepass"))
            score[end + 1], count[end + 1] = best, pieces
        return count[n]

    def text(self, text: str | None, known: dict[str, int]) -> int:
        """Number of pieces of a text; ``known`` remembers the counts of words."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        total = 0
        for word, times in Counter(text[text[0] == " ":].split(" ")).items():
            pieces = known.get(word)
            if pieces is None:
                pieces = known[word] = self.word(SPACE + word)
            total += times * pieces
        return total


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, n_tokens) for every row; null and empty texts have 0 tokens.

    Every word begins at a space and no piece crosses into the next word, as in tokenizers
    that split at spaces first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # as large as its file
    name = f"pieces-{hash(tuple(vocabulary))}"

    def count(batches):
        counter = PieceCounter(shared.value)
        for b in batches:
            known = worker_cache(name, MAX_CACHED_WORDS)
            yield pd.DataFrame({id_col: b.id, "n_tokens": [counter.text(t, known) for t in b.text]})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        count, f"`{id_col}` {kind}, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, to plan training budgets before tokenizing."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), read_vocabulary(model))
