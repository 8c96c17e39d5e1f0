"""Display expressions for chart-ready series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment colours: positive, negative, neutral.
POSITIVE_COLOUR = "#2ca02c"
NEGATIVE_COLOUR = "#d62728"
NEUTRAL_COLOUR = "#7f7f7f"


def price_label(price: Column) -> Column:
    """'$' and the price with thousands separators: 2 decimals below 1000, otherwise none.

    ``format_number`` rounds the double's exact value half to even; a minus sign follows '$'.
    """
    return F.when(price.isNull(), F.lit(None)).otherwise(
        F.concat(
            F.lit("$"),
            F.when(price < 1000, F.format_number(price, 2)).otherwise(F.format_number(price, 0)),
        )
    )


def sentiment_colour(score: Column) -> Column:
    return (
        F.when(score > 0, F.lit(POSITIVE_COLOUR))
        .when(score < 0, F.lit(NEGATIVE_COLOUR))
        .otherwise(F.lit(NEUTRAL_COLOUR))
    )


def capitalized(name: Column) -> Column:
    """First character upper-cased, the rest lower-cased."""
    return F.concat(F.upper(F.substring(name, 1, 1)), F.lower(F.substring(name, 2, 1 << 30)))
