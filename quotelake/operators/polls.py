"""Raw price-API responses: validation, decoding and flattening into quotes.

A poll is usable when its status is below 400 and its body parses as a JSON object with
at least one key. Bodies are parsed once into a VARIANT and kept as ``map<string, variant>``,
so asset keys are taken exactly and entry types (object, null, other) stay visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import json as J
from quotelake.functions.times import epoch_seconds_to_ts, utc_date

# Quarantine reasons, in the order they are tested.
REASONS = ("http_error", "empty_body", "not_json", "not_object", "no_keys")


def rejection_reason(status: Column, body: Column, doc: Column) -> Column:
    """The first reason a poll is unusable, NULL for a usable poll; ``doc`` is the parsed body."""
    obj = J.as_object(doc)
    return (
        F.when(status >= 400, F.lit("http_error"))
        .when(body.isNull() | body.rlike(r"(?U)^\s*$"), F.lit("empty_body"))
        .when(doc.isNull(), F.lit("not_json"))
        .when(obj.isNull(), F.lit("not_object"))
        .when(F.size(obj) == 0, F.lit("no_keys"))
    )


def with_snapshot(polls: DataFrame) -> DataFrame:
    """Adds ``snapshot``: the body as ``map<string, variant>`` for usable polls, else NULL."""
    polls = J.once(polls, "snapshot", J.as_object(J.parse(F.col("body"))))
    usable = (F.col("status") < 400) & (F.size("snapshot") > 0)
    return polls.withColumn("snapshot", F.when(usable, F.col("snapshot")))


def usable_polls(polls: DataFrame) -> DataFrame:
    """Usable polls with their parsed ``snapshot`` map."""
    return with_snapshot(polls.where(F.col("status") < 400)).where(F.col("snapshot").isNotNull())


def quarantine(polls: DataFrame) -> DataFrame:
    """Every unusable poll with the first reason that applies."""
    return (
        J.once(polls, "_doc", J.parse(F.col("body")))
        .select("poll_id", "ingested_at", "status",
                rejection_reason(F.col("status"), F.col("body"), F.col("_doc")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def decode_payloads(polls: DataFrame) -> DataFrame:
    """One row per usable poll: key count, sorted asset keys and how many are JSON null."""
    snap = F.col("snapshot")
    assets = F.map_filter(snap, lambda k, v: ~k.startswith("_"))
    return usable_polls(polls).select(
        "poll_id",
        "ingested_at",
        F.size(snap).alias("n_keys"),
        F.array_sort(F.array_distinct(F.map_keys(assets))).alias("asset_keys"),
        F.size(F.map_filter(assets, lambda k, v: F.is_variant_null(v))).alias("n_null_entries"),
    )


def explode_assets(snapshots: DataFrame, snapshot_col: str = "snapshot") -> DataFrame:
    """One row per top-level key not starting with '_': adds ``coin_id`` and ``entry``."""
    kept = [c for c in snapshots.columns if c != snapshot_col]
    return (
        snapshots.select(*kept, F.explode(F.col(snapshot_col)).alias("coin_id", "entry"))
        .where(~F.col("coin_id").startswith("_"))
    )


def asset_entries(polls: DataFrame) -> DataFrame:
    """Per usable poll and asset key: the entry's JSON kind and, for objects, its field count."""
    entries = explode_assets(usable_polls(polls).select("poll_id", "snapshot"))
    kind = J.json_kind(F.col("entry"))
    return entries.select(
        "poll_id",
        "coin_id",
        F.when(kind.isin("object", "null"), kind).otherwise(F.lit("other")).alias("entry_type"),
        F.when(kind == "object", F.size(J.as_object(F.col("entry")))).alias("n_fields"),
    )


def quote_fields(entry: Column, currency: str = "usd") -> list[Column]:
    """Typed quote columns from an asset entry object, for one quote currency."""
    return [
        J.number_field(entry, currency).alias("price"),
        J.number_field(entry, f"{currency}_market_cap").alias("market_cap"),
        J.number_field(entry, f"{currency}_24h_vol").alias("volume_24h"),
        J.number_field(entry, f"{currency}_24h_change").alias("change_24h"),
        epoch_seconds_to_ts(J.number_field(entry, "last_updated_at", "bigint")).alias("timestamp"),
    ]


def object_entries(snapshots: DataFrame, snapshot_col: str = "snapshot") -> DataFrame:
    """Asset entries whose value is a JSON object (null and scalar entries give no quote)."""
    return explode_assets(snapshots, snapshot_col).where(J.json_kind(F.col("entry")) == "object")


def quotes_currency(polls: DataFrame, currency: str) -> DataFrame:
    """Usable polls whose comma-separated currency list contains ``currency``."""
    return usable_polls(
        polls.where(F.array_contains(F.split(F.col("vs_currency"), ","), currency))
    )


def flatten_quotes(polls: DataFrame, currency: str = "usd") -> DataFrame:
    """Long-form quotes of one currency from usable polls; duplicates are kept."""
    entries = object_entries(quotes_currency(polls, currency).select("poll_id", "ingested_at", "snapshot"))
    return entries.select("poll_id", "coin_id", *quote_fields(F.col("entry"), currency), "ingested_at")


def landing_rows(polls: DataFrame) -> DataFrame:
    """Bronze snapshot rows for usable polls: payload kept byte for byte."""
    return usable_polls(polls).select(
        "poll_id",
        "ingested_at",
        utc_date(F.col("ingested_at")).alias("ingest_date"),
        F.concat(F.lit("market_data_"), F.date_format("ingested_at", "HHmmss")).alias("batch_name"),
        F.col("body").alias("payload"),
        "vs_currency",
    )


def cross_rates(polls: DataFrame) -> DataFrame:
    """Per UTC day, the EUR/USD rate implied by polls quoting both currencies.

    Lower median = the value at position ceil(n/2), ranked exactly across tasks.
    """
    from quotelake.operators.ranking import nearest_rank_percentiles

    both = usable_polls(polls.where(F.col("vs_currency") == "usd,eur"))
    entries = object_entries(both.select("ingested_at", "snapshot"))
    usd = J.number_field(F.col("entry"), "usd")
    eur = J.number_field(F.col("entry"), "eur")
    rates = entries.select(utc_date(F.col("ingested_at")).alias("day"), (eur / usd).alias("rate"),
                           usd.alias("usd"), eur.alias("eur")).where((F.col("usd") > 0) & (F.col("eur") > 0))
    med = nearest_rank_percentiles(rates, ["day"], "rate", {"median_rate": 0.5})
    spread = rates.groupBy("day").agg(F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"))
    return med.join(spread, "day").select("day", F.col("n").alias("n_pairs"), "median_rate", "min_rate", "max_rate")


def stack_assets(wide: DataFrame, id_cols: list[str], currency: str = "usd") -> DataFrame:
    """Wide snapshots (one struct column per asset) to long quote rows with ``unpivot``.

    Columns whose name starts with '_' are metadata and skipped; NULL entries give no row.
    The result has the same columns as ``flatten_quotes`` without ``poll_id``/``ingested_at``
    unless they are among ``id_cols``.
    """
    assets = [c for c in wide.columns if c not in id_cols and not c.startswith("_")]
    fields = [f"{currency}", f"{currency}_market_cap", f"{currency}_24h_vol", f"{currency}_24h_change",
              "last_updated_at"]

    def as_entry(c: str) -> Column:
        present = set(wide.schema[c].dataType.fieldNames())
        return F.struct(*[
            (F.col(c)[f].cast("double") if f in present else F.lit(None).cast("double")).alias(f) for f in fields
        ])

    uniform = wide.select(*id_cols, *[F.when(F.col(c).isNotNull(), as_entry(c)).alias(c) for c in assets])
    long = uniform.unpivot(id_cols, assets, "coin_id", "entry").where(F.col("entry").isNotNull())
    e = F.col("entry")
    return long.select(
        *id_cols, "coin_id",
        e[currency].alias("price"), e[f"{currency}_market_cap"].alias("market_cap"),
        e[f"{currency}_24h_vol"].alias("volume_24h"), e[f"{currency}_24h_change"].alias("change_24h"),
        epoch_seconds_to_ts(e["last_updated_at"].cast("bigint")).alias("timestamp"),
    )


def request_coverage(polls: DataFrame) -> DataFrame:
    """Per requested asset: how often usable polls answered it with an object, a JSON null, or not at all.

    Requested ids come from the comma list of each usable poll (each id counted once per
    poll); an answer is the top-level key equal to the id.
    """
    rows = usable_polls(polls).select(
        "poll_id", "snapshot", F.explode(F.array_distinct(F.split("requested_ids", ","))).alias("coin_id")
    ).where(F.col("coin_id") != "")
    entry = F.try_element_at("snapshot", F.col("coin_id"))
    kind = F.when(~F.map_contains_key("snapshot", F.col("coin_id")), F.lit("missing")).otherwise(J.json_kind(entry))
    agg = rows.select("coin_id", kind.alias("kind")).groupBy("coin_id").agg(
        F.count("*").alias("n_requested"),
        F.count_if(F.col("kind") == "object").alias("n_answered"),
        F.count_if(F.col("kind") == "null").alias("n_null"),
        F.count_if(F.col("kind") == "missing").alias("n_missing"),
    )
    return agg.withColumn("missing_share", F.col("n_missing") / F.col("n_requested"))
