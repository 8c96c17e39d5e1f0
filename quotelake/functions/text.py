"""Text expressions: tokens, normalised titles and mention tokens."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Word tokens: maximal runs of Unicode letters.
LETTER_RUN = r"\p{L}+"
# Mention tokens: maximal runs of Unicode letters, digits and '.'.
MENTION_RUN = r"[\p{L}\p{Nd}.]+"
# Unicode white space (Java's \s is ASCII-only without this flag).
_WS_RUN = r"(?U)\s+"


def word_tokens(text: Column) -> Column:
    """Lower-cased letter-run tokens, in order (NULL text gives NULL)."""
    return F.regexp_extract_all(F.lower(text), F.lit(LETTER_RUN), 0)


def mention_tokens(text: Column) -> Column:
    """Lower-cased runs of letters, digits and dots, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(MENTION_RUN), 0)


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC composition (Spark has no built-in normaliser); Arrow-batched."""
    return text.str.normalize("NFC")


def normalize_title(text: Column) -> Column:
    """NFC, lower case, runs of Unicode white space collapsed to one space, trimmed."""
    collapsed = F.regexp_replace(F.lower(nfc(text)), _WS_RUN, " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def strip_unicode(text: Column) -> Column:
    """Text stripped of leading and trailing Unicode white space."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def code_points(text: Column) -> Column:
    """Length in code points."""
    return F.char_length(text)
