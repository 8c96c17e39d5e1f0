"""Time expressions. Every result is defined in UTC and does not depend on the session zone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted scrape-time layout: date, 'T' or one space, time, optional 1-6 digit
# fraction, optional zone 'Z' or +HH:MM / -HH:MM. Nothing else (no trimming).
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"

SECONDS_PER_DAY = 86400


def parse_iso_utc(text: Column) -> Column:
    """ISO date-time text to a timestamp; zone-less text is UTC wall time.

    Invalid calendar values, other layouts and junk give NULL, never an error.
    """
    valid = text.rlike(ISO_DATETIME)
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(valid, F.try_to_timestamp(zoned))


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds (bigint) to a timestamp."""
    return F.timestamp_seconds(seconds)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def date_in_zone(zone: str) -> Callable[[Column], Column]:
    """The calendar date of a timestamp in an IANA time zone, daylight saving observed."""
    return lambda ts: utc_date(F.from_utc_timestamp(ts, zone))


def epoch_utc_date(seconds: Column) -> Column:
    """The UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def week_start(d: Column) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def seconds_between(later: Column, earlier_epoch_seconds: Column) -> Column:
    """``later`` (timestamp) minus epoch seconds, in seconds as a double keeping microseconds."""
    return (F.unix_micros(later) - earlier_epoch_seconds * F.lit(1_000_000)) / F.lit(1e6)


def iso_micros_text(ts: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss.ffffff' UTC text, the fraction omitted when zero.

    Requires a UTC session (see ``quotelake.session.ensure_utc``).
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(ts.isNull(), F.lit(None)).when(
        micros == 0, base
    ).otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
