"""Names for helper columns beside a caller's own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, each lengthened until no column of ``df`` has it in upper or lower case."""
    taken = {c.lower() for c in df.columns}
    longest = max(map(len, taken), default=0)
    return [n if n.lower() not in taken else n.ljust(longest + 1, "_") for n in names]
