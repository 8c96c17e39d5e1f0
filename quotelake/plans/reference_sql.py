r"""Reference statements, in DuckDB's SQL dialect, for the jobs of this package.

Each constant states independently what one job returns, over views named after the
raw tables (price_polls, quote_ticks, market_files, headline_files, raw_headlines,
news_pages, lexicon). The test-suite runs them with DuckDB and compares the results
with the Spark jobs. Times are handled in UTC explicitly.
"""

from __future__ import annotations


def _utc_date(expr: str) -> str:
    return f"CAST(({expr}) AT TIME ZONE 'UTC' AS DATE)"


def _parsed(col: str) -> str:
    """ISO scrape-time text to TIMESTAMPTZ; zone-less text is UTC; anything else NULL."""
    return (
        rf"(CASE WHEN regexp_full_match({col}, '\d{{4}}-\d{{2}}-\d{{2}}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})?') "
        rf"THEN try_cast(CASE WHEN regexp_matches({col}, '(Z|[+-]\d{{2}}:\d{{2}})$') THEN {col} ELSE {col} || 'Z' END AS TIMESTAMPTZ) END)"
    )


# Latest ingestion per (coin_id, quote time) of the USD quote history.
DEDUPE_QUOTES_SQL = """
SELECT coin_id, price_usd, market_cap, volume_24h, "timestamp", poll_id, ingested_at FROM (
  SELECT coin_id, price AS price_usd, market_cap, volume_24h, to_timestamp(last_updated_at) AS "timestamp",
         poll_id, ingested_at,
         row_number() OVER (PARTITION BY coin_id, last_updated_at ORDER BY ingested_at DESC, poll_id DESC) AS rn
  FROM quote_ticks WHERE vs_currency = 'usd'
) WHERE rn = 1
"""

PARSE_SCRAPE_TIMES_SQL = f"""
SELECT scraped_at, {_parsed('scraped_at')} AS "timestamp" FROM (SELECT DISTINCT scraped_at FROM raw_headlines)
"""

DEDUPE_HEADLINES_SQL = f"""
SELECT min(source) AS source, title, ts AS "timestamp"
FROM (SELECT source, title, {_parsed('scraped_at')} AS ts FROM raw_headlines)
GROUP BY title, ts
"""

_LEXICON_MAPS = """
lex AS (
  SELECT map_from_entries(list(struct_pack(k := word, v := kind))) AS kinds,
         map_from_entries(list(struct_pack(k := word, v := weight))) AS weights
  FROM lexicon
)"""

_HIT_VALUES = """list_filter(list_transform(toks, lambda x, i:
     CASE WHEN kinds[x] = 'polarity' THEN
       (CASE WHEN i > 1 AND kinds[toks[i-1]] = 'intensifier'
             THEN greatest(-1.0, least(1.0, weights[x] * weights[toks[i-1]])) ELSE weights[x] END)
       * (CASE WHEN (CASE WHEN i > 1 AND kinds[toks[i-1]] = 'intensifier'
                          THEN (CASE WHEN i > 2 THEN kinds[toks[i-2]] END)
                          ELSE (CASE WHEN i > 1 THEN kinds[toks[i-1]] END) END) = 'negator'
              THEN -0.5 ELSE 1.0 END)
     END), lambda v: v IS NOT NULL)"""

_SCORE = f"CAST(COALESCE(list_avg({_HIT_VALUES}), 0.0) AS FLOAT)"

SCORE_HEADLINES_SQL = f"""
WITH {_LEXICON_MAPS},
t AS (SELECT title, regexp_extract_all(lower(title), '\\p{{L}}+') AS toks
      FROM (SELECT DISTINCT title FROM raw_headlines WHERE title IS NOT NULL))
SELECT title, {_SCORE} AS sentiment_score FROM t, lex
"""

SCORED_HEADLINES_SQL = f"""
WITH {_LEXICON_MAPS},
d AS ({DEDUPE_HEADLINES_SQL}),
t AS (SELECT *, regexp_extract_all(lower(title), '\\p{{L}}+') AS toks FROM d)
SELECT source, title, "timestamp", {_SCORE} AS sentiment_score FROM t, lex
"""

DAILY_SENTIMENT_SQL = f"""
WITH s AS ({SCORED_HEADLINES_SQL})
SELECT {_utc_date('"timestamp"')} AS calc_date, avg(CAST(sentiment_score AS DOUBLE)) AS avg_sentiment,
       count(*) AS news_volume
FROM s GROUP BY 1
"""

DAILY_MARKET_SQL = f"""
WITH q AS ({DEDUPE_QUOTES_SQL})
SELECT {_utc_date('"timestamp"')} AS calc_date, coin_id, avg(price_usd) AS avg_price,
       max(volume_24h) AS peak_volume, count(*) AS n_quotes
FROM q GROUP BY 1, 2
"""


def _exact_rounded_mean(col: str, scale: int) -> str:
    """Mean of the shortest decimal forms of ``col``, rounded half away from zero, as DOUBLE.

    Works in 128-bit integers: each value is read as a DECIMAL(38,20), its digits taken as
    an integer (the value times 10^20), summed, and divided exactly.
    """
    unit = f"CAST('{10 ** (20 - scale)}' AS HUGEINT)"
    digits = f"CAST(replace(CAST(CAST(CAST(CAST({col} AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)) AS VARCHAR), '.', '') AS HUGEINT)"
    s = f"sum({digits})"
    n = f"CAST(count({col}) AS HUGEINT)"
    mag = f"(2 * abs({s}) + {n} * {unit}) // (2 * {n} * {unit})"
    return f"(CASE WHEN count({col}) = 0 THEN NULL ELSE CAST(sign({s}) * {mag} AS DOUBLE) / {10 ** scale}.0 + 0.0 END)"


DAILY_METRICS_SQL = f"""
WITH q AS ({DEDUPE_QUOTES_SQL}),
s AS ({SCORED_HEADLINES_SQL}),
m AS (SELECT {_utc_date('"timestamp"')} AS calc_date, coin_id,
             {_exact_rounded_mean('price_usd', 2)} AS price_usd, max(volume_24h) AS peak_volume
      FROM q GROUP BY 1, 2),
n AS (SELECT {_utc_date('"timestamp"')} AS calc_date,
             {_exact_rounded_mean('sentiment_score', 4)} AS sentiment_index, count(*) AS news_count
      FROM s WHERE "timestamp" IS NOT NULL GROUP BY 1)
SELECT m.calc_date, m.coin_id, m.price_usd, m.peak_volume,
       COALESCE(n.sentiment_index, 0.0) AS sentiment_index, CAST(COALESCE(n.news_count, 0) AS BIGINT) AS news_count
FROM m LEFT JOIN n ON m.calc_date = n.calc_date
"""

DISTINCT_ASSETS_SQL = f"""
WITH q AS ({DEDUPE_QUOTES_SQL})
SELECT CAST(count(*) AS BIGINT) AS n_assets, COALESCE(string_agg(coin_id, ', ' ORDER BY coin_id COLLATE C), '') AS asset_list
FROM (SELECT DISTINCT coin_id FROM q)
"""

LATEST_METRICS_SQL = f"""
WITH g AS ({DAILY_METRICS_SQL})
SELECT CAST(row_number() OVER (ORDER BY calc_date DESC NULLS LAST, coin_id COLLATE C) AS INTEGER) AS rank, *
FROM g ORDER BY calc_date DESC NULLS LAST, coin_id COLLATE C LIMIT 20
"""

ASSET_HISTORY_SQL = f"""
WITH g AS ({DAILY_METRICS_SQL}) SELECT * FROM g WHERE coin_id = 'aurelcoin'
"""

WEEKLY_ROLLUP_SQL = f"""
WITH g AS (SELECT *, calc_date - CAST((isodow(calc_date) - 1) AS INTEGER) AS week FROM ({DAILY_METRICS_SQL}) WHERE calc_date IS NOT NULL)
SELECT 'week' AS level, coin_id, week, count(*) AS n_rows, avg(price_usd) AS avg_price, CAST(sum(news_count) AS BIGINT) AS total_news FROM g GROUP BY coin_id, week
UNION ALL
SELECT 'asset', coin_id, NULL, count(*), avg(price_usd), CAST(sum(news_count) AS BIGINT) FROM g GROUP BY coin_id
UNION ALL
SELECT 'all', NULL, NULL, count(*), avg(price_usd), CAST(sum(news_count) AS BIGINT) FROM g
"""

MONTHLY_ASSET_SUMMARY_SQL = f"""
WITH g AS (SELECT *, date_trunc('month', calc_date)::DATE AS month FROM ({DAILY_METRICS_SQL})
           WHERE calc_date IS NOT NULL AND price_usd IS NOT NULL)
SELECT coin_id, month, arg_min(price_usd, calc_date) AS first_price, arg_max(price_usd, calc_date) AS last_price,
       min(price_usd) AS min_price, max(price_usd) AS max_price,
       CASE WHEN arg_min(price_usd, calc_date) <> 0 THEN arg_max(price_usd, calc_date) / arg_min(price_usd, calc_date) - 1 END AS change,
       avg(sentiment_index) AS avg_sentiment
FROM g GROUP BY 1, 2
"""

HOURLY_OHLC_SQL = f"""
WITH q AS ({DEDUPE_QUOTES_SQL})
SELECT coin_id, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour,
       arg_min(price_usd, "timestamp") AS open, max(price_usd) AS high, min(price_usd) AS low,
       arg_max(price_usd, "timestamp") AS close, count(*) AS n_quotes
FROM q WHERE "timestamp" IS NOT NULL AND price_usd IS NOT NULL GROUP BY 1, 2
"""

DAILY_RETURNS_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_MARKET_SQL}) WHERE calc_date IS NOT NULL AND avg_price IS NOT NULL),
l AS (SELECT coin_id, calc_date, avg_price,
             lag(calc_date) OVER (PARTITION BY coin_id ORDER BY calc_date) AS prev_date,
             lag(avg_price) OVER (PARTITION BY coin_id ORDER BY calc_date) AS prev_price FROM d)
SELECT *, CASE WHEN prev_price <> 0 THEN avg_price / prev_price - 1 END AS ret FROM l
"""

ROLLING_7D_PRICE_SQL = f"""
WITH d AS (SELECT * FROM ({DAILY_MARKET_SQL}) WHERE calc_date IS NOT NULL AND avg_price IS NOT NULL)
SELECT a.coin_id, a.calc_date, a.avg_price, avg(b.avg_price) AS ma_7d, CAST(count(*) AS INTEGER) AS n_days
FROM d a JOIN d b ON a.coin_id = b.coin_id AND b.calc_date BETWEEN a.calc_date - 6 AND a.calc_date
GROUP BY 1, 2, 3
"""

INTRADAY_VOLATILITY_SQL = f"""
WITH q AS ({DEDUPE_QUOTES_SQL})
SELECT coin_id, {_utc_date('"timestamp"')} AS calc_date, count(*) AS n_quotes, min(price_usd) AS min_price,
       max(price_usd) AS max_price, CASE WHEN count(*) >= 2 THEN stddev_samp(price_usd) END AS stddev_price,
       CASE WHEN min(price_usd) > 0 THEN (max(price_usd) - min(price_usd)) / min(price_usd) END AS range_pct
FROM q WHERE "timestamp" IS NOT NULL AND price_usd IS NOT NULL GROUP BY 1, 2
"""

MARKET_CAP_DOMINANCE_SQL = f"""
WITH q AS ({DEDUPE_QUOTES_SQL}),
l AS (SELECT {_utc_date('"timestamp"')} AS calc_date, coin_id, arg_max(market_cap, "timestamp") AS market_cap
      FROM q WHERE "timestamp" IS NOT NULL AND market_cap > 0 GROUP BY 1, 2)
SELECT calc_date, coin_id, market_cap, market_cap / sum(market_cap) OVER (PARTITION BY calc_date) AS share,
       CAST(row_number() OVER (PARTITION BY calc_date ORDER BY market_cap DESC, coin_id COLLATE C) AS INTEGER) AS rank
FROM l
"""

TOP_MOVERS_DAILY_SQL = """
WITH l AS (
  SELECT CAST(to_timestamp(last_updated_at) AT TIME ZONE 'UTC' AS DATE) AS calc_date, coin_id, change_24h,
         row_number() OVER (PARTITION BY coin_id, CAST(to_timestamp(last_updated_at) AT TIME ZONE 'UTC' AS DATE)
                            ORDER BY last_updated_at DESC, ingested_at DESC, poll_id DESC) AS rn
  FROM quote_ticks WHERE vs_currency = 'usd' AND last_updated_at IS NOT NULL AND change_24h IS NOT NULL),
r AS (SELECT calc_date, coin_id, change_24h,
             row_number() OVER (PARTITION BY calc_date ORDER BY abs(change_24h) DESC, coin_id COLLATE C) AS rank
      FROM l WHERE rn = 1)
SELECT calc_date, CAST(rank AS INTEGER) AS rank, coin_id, change_24h FROM r WHERE rank <= 5
"""

_USD_TIMED = "(SELECT DISTINCT * FROM quote_ticks WHERE vs_currency = 'usd' AND last_updated_at IS NOT NULL)"

STALE_POLL_RATE_SQL = f"""
WITH o AS (SELECT coin_id, ingested_at, last_updated_at,
                  row_number() OVER (PARTITION BY coin_id, last_updated_at ORDER BY ingested_at, poll_id) AS k
           FROM {_USD_TIMED})
SELECT coin_id, {_utc_date('ingested_at')} AS calc_date, count(*) AS n_entries,
       count(*) FILTER (WHERE k = 1) AS n_new, 1 - (count(*) FILTER (WHERE k = 1)) / count(*) AS stale_share
FROM o GROUP BY 1, 2
"""

_LAGS = f"""(SELECT coin_id, (epoch_us(ingested_at) - last_updated_at * 1000000) / 1e6 AS lag_s FROM {_USD_TIMED})"""

FEED_LAG_PERCENTILES_SQL = f"""
WITH r AS (SELECT coin_id, lag_s, row_number() OVER (PARTITION BY coin_id ORDER BY lag_s) AS k,
                  count(*) OVER (PARTITION BY coin_id) AS n FROM {_LAGS})
SELECT coin_id, max(n) AS n,
       max(lag_s) FILTER (WHERE k = (n + 1) // 2) AS p50_lag_s,
       max(lag_s) FILTER (WHERE k = (19 * n + 19) // 20) AS p95_lag_s,
       max(lag_s) AS max_lag_s
FROM r GROUP BY coin_id
"""

QUOTE_GAPS_SQL = f"""
WITH q AS (SELECT DISTINCT coin_id, "timestamp" FROM ({DEDUPE_QUOTES_SQL}) WHERE "timestamp" IS NOT NULL),
p AS (SELECT coin_id, lag("timestamp") OVER (PARTITION BY coin_id ORDER BY "timestamp") AS gap_start,
             "timestamp" AS gap_end FROM q)
SELECT coin_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 AS gap_minutes
FROM p WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 > 30
"""

MISSING_ASSET_DAYS_SQL = f"""
WITH d AS (SELECT DISTINCT coin_id, {_utc_date('"timestamp"')} AS calc_date FROM ({DEDUPE_QUOTES_SQL}) WHERE "timestamp" IS NOT NULL),
s AS (SELECT coin_id, min(calc_date) AS lo, max(calc_date) AS hi FROM d GROUP BY 1),
c AS (SELECT coin_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS calc_date FROM s)
SELECT coin_id, calc_date FROM c EXCEPT SELECT coin_id, calc_date FROM d
"""

PRICE_ANOMALIES_SQL = f"""
WITH q AS (SELECT coin_id, "timestamp", price_usd, {_utc_date('"timestamp"')} AS calc_date
           FROM ({DEDUPE_QUOTES_SQL}) WHERE "timestamp" IS NOT NULL AND price_usd IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY coin_id, calc_date ORDER BY price_usd) AS k,
             count(*) OVER (PARTITION BY coin_id, calc_date) AS n FROM q),
m AS (SELECT coin_id, calc_date, max(price_usd) FILTER (WHERE k = (n + 1) // 2) AS day_median FROM r GROUP BY 1, 2)
SELECT q.coin_id, q."timestamp", q.price_usd, m.day_median,
       CASE WHEN m.day_median <> 0 THEN q.price_usd / m.day_median - 1 END AS deviation
FROM q JOIN m USING (coin_id, calc_date)
WHERE q.price_usd <= 0 OR abs(q.price_usd - m.day_median) > 0.2 * abs(m.day_median)
"""

VALIDATE_QUOTE_TICKS_SQL = """
SELECT DISTINCT poll_id, coin_id, rule FROM (
  SELECT poll_id, coin_id, 'null_price' AS rule FROM quote_ticks WHERE price IS NULL
  UNION ALL SELECT poll_id, coin_id, 'non_positive_price' FROM quote_ticks WHERE price <= 0
  UNION ALL SELECT poll_id, coin_id, 'null_time' FROM quote_ticks WHERE last_updated_at IS NULL
  UNION ALL SELECT poll_id, coin_id, 'future_time' FROM quote_ticks WHERE last_updated_at * 1000000 - epoch_us(ingested_at) > 300000000
  UNION ALL SELECT poll_id, coin_id, 'zero_market_cap' FROM quote_ticks WHERE market_cap = 0
  UNION ALL SELECT poll_id, coin_id, 'null_volume' FROM quote_ticks WHERE volume_24h IS NULL)
"""

HEADLINE_REJECTS_SQL = f"""
WITH r AS (SELECT ingest_date, source,
  CASE WHEN title IS NULL THEN 'null_title'
       WHEN length(regexp_replace(title, '^[\\s\\p{{Z}}\\x{{85}}\\x{{1C}}-\\x{{1F}}]+|[\\s\\p{{Z}}\\x{{85}}\\x{{1C}}-\\x{{1F}}]+$', '', 'g')) <= 15 THEN 'short_title'
       WHEN {_parsed('scraped_at')} IS NULL THEN 'bad_time' END AS reason
  FROM raw_headlines)
SELECT ingest_date, source, reason, count(*) AS n_rows FROM r WHERE reason IS NOT NULL GROUP BY 1, 2, 3
"""

HEADLINE_RESCRAPE_STATS_SQL = f"""
WITH r AS (SELECT DISTINCT title, {_parsed('scraped_at')} AS ts, batch_id FROM raw_headlines WHERE title IS NOT NULL)
SELECT title, min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT ts) AS n_scrapes,
       count(DISTINCT batch_id) AS n_batches, count(DISTINCT {_utc_date('ts')}) AS n_days
FROM r WHERE ts IS NOT NULL GROUP BY title
"""

_NORM = r"trim(regexp_replace(lower(nfc_normalize(title)), '[\s\p{Z}\x{85}\x{1C}-\x{1F}]+', ' ', 'g'))"

NORMALIZED_TITLE_DEDUPE_SQL = f"""
WITH r AS (SELECT title, {_parsed('scraped_at')} AS ts,
                  {_NORM} AS norm
           FROM raw_headlines WHERE title IS NOT NULL)
SELECT {_utc_date('ts')} AS calc_date, norm, count(*) AS n_rows, min(ts) AS first_seen,
       min(title COLLATE C) FILTER (WHERE ts = first_ts) AS sample_title
FROM (SELECT *, min(ts) OVER (PARTITION BY {_utc_date('ts')}, norm) AS first_ts FROM r WHERE norm <> '' AND ts IS NOT NULL)
GROUP BY 1, 2
"""

SOURCE_SENTIMENT_DAILY_SQL = f"""
WITH s AS ({SCORED_HEADLINES_SQL})
SELECT source, {_utc_date('"timestamp"')} AS calc_date, count(*) AS n_headlines,
       avg(CAST(sentiment_score AS DOUBLE)) AS avg_sentiment,
       count(*) FILTER (WHERE sentiment_score > 0) AS n_positive, count(*) FILTER (WHERE sentiment_score < 0) AS n_negative
FROM s WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

SENTIMENT_HISTOGRAM_SQL = f"""
WITH s AS ({SCORED_HEADLINES_SQL})
SELECT {_utc_date('"timestamp"')} AS calc_date, least(floor(CAST(sentiment_score AS DOUBLE) * 4), 3) / 4.0 AS bin_low,
       count(*) AS n
FROM s WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

NEWS_DAYS_WITHOUT_QUOTES_SQL = f"""
WITH s AS ({SCORED_HEADLINES_SQL}), q AS ({DEDUPE_QUOTES_SQL})
SELECT {_utc_date('"timestamp"')} AS calc_date, count(*) AS news_count, avg(CAST(sentiment_score AS DOUBLE)) AS avg_sentiment
FROM s WHERE "timestamp" IS NOT NULL
  AND {_utc_date('"timestamp"')} NOT IN (SELECT {_utc_date('"timestamp"')} FROM q WHERE "timestamp" IS NOT NULL)
GROUP BY 1
"""

QUARANTINE_BAD_POLLS_SQL = """
SELECT poll_id, ingested_at, status, reason FROM (
  SELECT *, CASE WHEN status >= 400 THEN 'http_error'
                 WHEN body IS NULL OR regexp_full_match(body, '[\\s\\p{Z}\\x{85}\\x{1C}-\\x{1F}]*') THEN 'empty_body'
                 WHEN NOT json_valid(body) THEN 'not_json'
                 WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
                 WHEN len(json_keys(body)) = 0 THEN 'no_keys' END AS reason
  FROM price_polls) WHERE reason IS NOT NULL
"""

_USABLE_POLLS = """(SELECT * FROM price_polls WHERE status < 400 AND json_valid(body) AND json_type(body) = 'OBJECT'
                    AND len(json_keys(body)) > 0)"""

DECODE_QUOTE_PAYLOADS_SQL = f"""
SELECT poll_id, ingested_at, CAST(len(json_keys(body)) AS INTEGER) AS n_keys,
       list_sort(list_distinct(list_filter(json_keys(body), lambda k: NOT starts_with(k, '_')))) AS asset_keys,
       CAST((SELECT count(*) FROM json_each(body) e WHERE NOT starts_with(e.key, '_') AND json_type(e.value) = 'NULL') AS INTEGER) AS n_null_entries
FROM {_USABLE_POLLS}
"""

ASSET_ENTRIES_SQL = f"""
SELECT p.poll_id, e.key AS coin_id,
       CASE json_type(e.value) WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'other' END AS entry_type,
       CASE WHEN json_type(e.value) = 'OBJECT' THEN CAST(len(json_keys(e.value)) AS INTEGER) END AS n_fields
FROM {_USABLE_POLLS} p, json_each(p.body) e WHERE NOT starts_with(e.key, '_')
"""


def _num(obj: str, field: str, cast: str = "DOUBLE") -> str:
    v = f"json_extract({obj}, ['{field}'])[1]"
    return f"(CASE WHEN json_type({v}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(CAST({v} AS DOUBLE) AS {cast}) END)"


FLATTEN_QUOTES_SQL = f"""
SELECT p.poll_id, e.key AS coin_id, {_num('e.value', 'usd')} AS price, {_num('e.value', 'usd_market_cap')} AS market_cap,
       {_num('e.value', 'usd_24h_vol')} AS volume_24h, {_num('e.value', 'usd_24h_change')} AS change_24h,
       to_timestamp({_num('e.value', 'last_updated_at', 'BIGINT')}) AS "timestamp", p.ingested_at
FROM {_USABLE_POLLS} p, json_each(p.body) e
WHERE list_contains(string_split(p.vs_currency, ','), 'usd') AND NOT starts_with(e.key, '_') AND json_type(e.value) = 'OBJECT'
"""

CURRENCY_CROSS_RATE_SQL = f"""
WITH r AS (
  SELECT {_utc_date('p.ingested_at')} AS day, {_num('e.value', 'eur')} / {_num('e.value', 'usd')} AS rate
  FROM {_USABLE_POLLS} p, json_each(p.body) e
  WHERE p.vs_currency = 'usd,eur' AND NOT starts_with(e.key, '_') AND json_type(e.value) = 'OBJECT'
    AND {_num('e.value', 'usd')} > 0 AND {_num('e.value', 'eur')} > 0),
k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY rate) AS k, count(*) OVER (PARTITION BY day) AS n FROM r)
SELECT day, max(n) AS n_pairs, max(rate) FILTER (WHERE k = (n + 1) // 2) AS median_rate,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM k GROUP BY day
"""

POLL_HEALTH_DAILY_SQL = f"""
WITH r AS (
  SELECT {_utc_date('ingested_at')} AS day, status,
         CASE WHEN status >= 400 THEN 'http_error'
              WHEN body IS NULL OR regexp_full_match(body, '[\\s\\p{{Z}}\\x{{85}}\\x{{1C}}-\\x{{1F}}]*') THEN 'empty_body'
              WHEN NOT json_valid(body) THEN 'not_json'
              WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
              WHEN len(json_keys(body)) = 0 THEN 'no_keys' END AS reason,
         body FROM price_polls)
SELECT day, count(*) AS n_polls, count(*) FILTER (WHERE reason = 'http_error') AS n_http_error,
       count(*) FILTER (WHERE reason IS NOT NULL AND reason <> 'http_error') AS n_bad_body,
       count(*) FILTER (WHERE reason IS NULL) AS n_usable,
       avg(CASE WHEN reason IS NULL THEN len(list_filter(json_keys(body), lambda k: NOT starts_with(k, '_'))) END) AS mean_assets
FROM r GROUP BY day
"""

LATE_ARRIVALS_SQL = f"""
SELECT kind, arrival_date, bucket, count(*) AS n_rows FROM (
  SELECT 'quote' AS kind, {_utc_date('ingested_at')} AS arrival_date,
         CASE WHEN lag < 0 THEN 'early' WHEN lag <= 300 THEN 'le_5m' WHEN lag <= 3600 THEN 'le_1h'
              WHEN lag <= 86400 THEN 'le_1d' ELSE 'gt_1d' END AS bucket
  FROM (SELECT ingested_at, (epoch_us(ingested_at) - last_updated_at * 1000000) / 1e6 AS lag FROM quote_ticks
        WHERE last_updated_at IS NOT NULL)
  UNION ALL
  SELECT 'headline', ingest_date,
         CASE WHEN d < 0 THEN 'early' WHEN d = 0 THEN 'same_day' WHEN d = 1 THEN 'next_day' ELSE 'later' END
  FROM (SELECT ingest_date, ingest_date - {_utc_date(_parsed('scraped_at'))} AS d FROM raw_headlines
        WHERE {_parsed('scraped_at')} IS NOT NULL))
GROUP BY 1, 2, 3
"""

_FILES = """(SELECT 'market' AS kind, * FROM market_files UNION ALL SELECT 'news', * FROM headline_files)"""
_FOLDER_DATE = "try_cast(regexp_extract(file_path, '(\\d{4}-\\d{2}-\\d{2})/[^/]*$', 1) AS DATE)"

BRONZE_FILE_INVENTORY_SQL = f"""
SELECT kind, {_FOLDER_DATE} AS ingest_date, count(*) AS n_files, CAST(sum(COALESCE(octet_length(encode(content)), 0)) AS BIGINT) AS n_bytes,
       count(*) FILTER (WHERE content IS NULL OR content = '') AS n_empty,
       count(*) FILTER (WHERE content <> '' AND NOT (json_valid(content) AND json_type(content) = CASE kind WHEN 'market' THEN 'OBJECT' ELSE 'ARRAY' END)) AS n_unparseable,
       min(modified_at) AS first_write, max(modified_at) AS last_write
FROM {_FILES} GROUP BY 1, 2
"""

DUPLICATE_BRONZE_FILES_SQL = f"""
SELECT kind, min(file_path COLLATE C) AS first_path, count(*) AS n_files, list_sort(list(file_path)) AS paths
FROM {_FILES} WHERE content <> '' GROUP BY kind, content HAVING count(*) >= 2
"""

SCAN_QUOTE_SNAPSHOTS_SQL = f"""
SELECT file_path, {_FOLDER_DATE} AS ingest_date,
       CASE WHEN regexp_matches(file_path, 'market_data_\\d{{6}}')
            THEN regexp_replace(regexp_extract(file_path, 'market_data_(\\d{{6}})', 1), '(\\d\\d)(\\d\\d)(\\d\\d)', '\\1:\\2:\\3') END AS batch_time,
       CAST(len(json_keys(content)) AS INTEGER) AS n_keys,
       list_sort(list_filter(json_keys(content), lambda k: NOT starts_with(k, '_'))) AS asset_keys, modified_at
FROM market_files WHERE json_valid(content) AND json_type(content) = 'OBJECT'
"""

SCAN_HEADLINE_BATCHES_SQL = """
SELECT f.file_path, CAST(e.key AS INTEGER) AS position,
       CASE WHEN json_type(e.value, '$.source') IN ('NULL') THEN NULL ELSE json_extract_string(e.value, '$.source') END AS source,
       CASE WHEN json_type(e.value, '$.title') IN ('NULL') THEN NULL ELSE json_extract_string(e.value, '$.title') END AS title,
       CASE WHEN json_type(e.value, '$.scraped_at') IN ('NULL') THEN NULL ELSE json_extract_string(e.value, '$.scraped_at') END AS scraped_at,
       len(list_filter(json_keys(e.value), lambda k: k NOT IN ('source', 'title', 'scraped_at'))) > 0 AS has_extra
FROM headline_files f, json_each(f.content) e
WHERE json_valid(f.content) AND json_type(f.content) = 'ARRAY' AND json_type(e.value) = 'OBJECT'
"""

FLATTEN_MARKET_FILES_SQL = f"""
SELECT f.file_path, {_FOLDER_DATE.replace('file_path', 'f.file_path')} AS ingest_date, e.key AS coin_id,
       {_num('e.value', 'usd')} AS price_usd, {_num('e.value', 'usd_market_cap')} AS market_cap,
       {_num('e.value', 'usd_24h_vol')} AS volume_24h, {_num('e.value', 'usd_24h_change')} AS change_24h,
       to_timestamp({_num('e.value', 'last_updated_at', 'BIGINT')}) AS "timestamp", f.modified_at
FROM market_files f, json_each(f.content) e
WHERE json_valid(f.content) AND json_type(f.content) = 'OBJECT' AND NOT starts_with(e.key, '_') AND json_type(e.value) = 'OBJECT'
"""

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH entries AS (
  SELECT 'poll' AS origin, p.ingested_at AS t, e.value AS v FROM {_USABLE_POLLS} p, json_each(p.body) e
  WHERE NOT starts_with(e.key, '_') AND json_type(e.value) = 'OBJECT'
  UNION ALL
  SELECT 'file', f.modified_at, e.value FROM market_files f, json_each(f.content) e
  WHERE json_valid(f.content) AND json_type(f.content) = 'OBJECT' AND NOT starts_with(e.key, '_') AND json_type(e.value) = 'OBJECT')
SELECT origin, field, count(*) AS n_entries, min(t) AS first_seen, max(t) AS last_seen
FROM (SELECT origin, t, unnest(json_keys(v)) AS field FROM entries) GROUP BY 1, 2
"""

TOP_TERMS_DAILY_SQL = f"""
WITH s AS ({SCORED_HEADLINES_SQL}),
t AS (SELECT {_utc_date('"timestamp"')} AS calc_date, unnest(regexp_extract_all(lower(title), '\\p{{L}}+')) AS token
      FROM s WHERE "timestamp" IS NOT NULL AND title IS NOT NULL),
c AS (SELECT calc_date, token, count(*) AS n FROM t
      WHERE length(token) >= 3 AND token NOT IN (SELECT word FROM lexicon) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY calc_date ORDER BY n DESC, token COLLATE C) AS rank FROM c)
SELECT calc_date, CAST(rank AS INTEGER) AS rank, token, n FROM r WHERE rank <= 10
"""

SENTIMENT_EWMA_SQL = f"""
WITH RECURSIVE d AS (SELECT calc_date, avg_sentiment, row_number() OVER (ORDER BY calc_date) AS k
                     FROM ({DAILY_SENTIMENT_SQL}) WHERE calc_date IS NOT NULL),
e AS (SELECT k, calc_date, avg_sentiment, avg_sentiment AS ewma FROM d WHERE k = 1
      UNION ALL
      SELECT d.k, d.calc_date, d.avg_sentiment, 0.3 * d.avg_sentiment + 0.7 * e.ewma FROM d JOIN e ON d.k = e.k + 1)
SELECT calc_date, avg_sentiment, ewma FROM e
"""

_HIT_STRUCTS = """list_filter(list_transform(toks, lambda x, i:
     CASE WHEN kinds[x] = 'polarity' THEN struct_pack(
       word := x,
       value := (CASE WHEN i > 1 AND kinds[toks[i-1]] = 'intensifier'
                      THEN greatest(-1.0, least(1.0, weights[x] * weights[toks[i-1]])) ELSE weights[x] END)
                * (CASE WHEN COALESCE((CASE WHEN i > 1 AND kinds[toks[i-1]] = 'intensifier'
                                            THEN (CASE WHEN i > 2 THEN kinds[toks[i-2]] END)
                                            ELSE (CASE WHEN i > 1 THEN kinds[toks[i-1]] END) END) = 'negator', false)
                        THEN -0.5 ELSE 1.0 END),
       negated := COALESCE((CASE WHEN i > 1 AND kinds[toks[i-1]] = 'intensifier'
                                 THEN (CASE WHEN i > 2 THEN kinds[toks[i-2]] END)
                                 ELSE (CASE WHEN i > 1 THEN kinds[toks[i-1]] END) END) = 'negator', false))
     END), lambda v: v IS NOT NULL)"""

SENTIMENT_WORD_CONTRIBUTIONS_SQL = f"""
WITH {_LEXICON_MAPS},
d AS ({DEDUPE_HEADLINES_SQL}),
t AS (SELECT *, regexp_extract_all(lower(title), '\\p{{L}}+') AS toks FROM d
      WHERE "timestamp" IS NOT NULL AND title IS NOT NULL),
h AS (SELECT {_utc_date('"timestamp"')} AS calc_date, unnest({_HIT_STRUCTS}) AS hit FROM t, lex)
SELECT calc_date, hit.word AS word, count(*) AS n_hits, sum(hit.value) AS total_value,
       count(*) FILTER (WHERE hit.negated) AS n_negated
FROM h GROUP BY 1, 2
"""

_MENTIONS = f"""
m AS (
  SELECT s.title, s."timestamp", s.sentiment_score, a.coin_id
  FROM (SELECT *, list_distinct(regexp_extract_all(lower(title), '[\\p{{L}}\\p{{Nd}}.]+')) AS mt
        FROM ({SCORED_HEADLINES_SQL}) WHERE "timestamp" IS NOT NULL AND title IS NOT NULL) s,
       (SELECT DISTINCT coin_id, split_part(coin_id, '-', 1) AS name FROM quote_ticks WHERE coin_id IS NOT NULL) a
  WHERE list_contains(s.mt, a.name))"""

ASSET_NEWS_SENTIMENT_SQL = f"""
WITH {_MENTIONS.strip()}
SELECT coin_id, {_utc_date('"timestamp"')} AS calc_date, count(*) AS n_mentions,
       avg(CAST(sentiment_score AS DOUBLE)) AS avg_sentiment
FROM m GROUP BY 1, 2
"""

PER_ASSET_DAILY_METRICS_SQL = f"""
WITH q AS ({DEDUPE_QUOTES_SQL}),
{_MENTIONS.strip()},
mk AS (SELECT {_utc_date('"timestamp"')} AS calc_date, coin_id,
              {_exact_rounded_mean('price_usd', 2)} AS price_usd, max(volume_24h) AS peak_volume
       FROM q GROUP BY 1, 2),
n AS (SELECT {_utc_date('"timestamp"')} AS calc_date, coin_id,
             {_exact_rounded_mean('sentiment_score', 4)} AS sentiment_index, count(*) AS news_count
      FROM m GROUP BY 1, 2)
SELECT mk.calc_date, mk.coin_id, mk.price_usd, mk.peak_volume,
       COALESCE(n.sentiment_index, 0.0) AS sentiment_index, CAST(COALESCE(n.news_count, 0) AS BIGINT) AS news_count
FROM mk LEFT JOIN n ON mk.calc_date = n.calc_date AND mk.coin_id = n.coin_id
"""

QUOTE_COVERAGE_BY_REQUEST_SQL = f"""
WITH r AS (
  SELECT p.poll_id, p.body, u.coin_id
  FROM {_USABLE_POLLS} p, (SELECT DISTINCT unnest(string_split(p.requested_ids, ',')) AS coin_id) u
  WHERE u.coin_id <> ''),
t AS (
  SELECT r.coin_id, (SELECT json_type(e.value) FROM json_each(r.body) e WHERE e.key = r.coin_id LIMIT 1) AS jt
  FROM r),
k AS (
  SELECT coin_id, CASE WHEN jt IS NULL THEN 'missing' WHEN jt = 'OBJECT' THEN 'object'
                       WHEN jt = 'NULL' THEN 'null' ELSE 'other' END AS kind
  FROM t)
SELECT coin_id, count(*) AS n_requested, count(*) FILTER (WHERE kind = 'object') AS n_answered,
       count(*) FILTER (WHERE kind = 'null') AS n_null, count(*) FILTER (WHERE kind = 'missing') AS n_missing,
       (count(*) FILTER (WHERE kind = 'missing')) / count(*) AS missing_share
FROM k GROUP BY coin_id
"""

HOURLY_SENTIMENT_IMPULSE_SQL = f"""
WITH {_MENTIONS.strip()},
o AS ({HOURLY_OHLC_SQL}),
t AS (SELECT coin_id, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour, count(*) AS n_mentions,
             avg(CAST(sentiment_score AS DOUBLE)) AS avg_sentiment
      FROM m GROUP BY 1, 2)
SELECT t.coin_id, t.hour, t.n_mentions, t.avg_sentiment, o.close, n.close AS next_close,
       CASE WHEN o.close > 0 THEN n.close / o.close - 1 END AS ret_next_hour
FROM t LEFT JOIN o ON t.coin_id = o.coin_id AND t.hour = o.hour
LEFT JOIN o n ON t.coin_id = n.coin_id AND n.hour = t.hour + INTERVAL 1 HOUR
"""


def _metrics_by_day(day: str) -> str:
    """The daily metrics with another date for a time."""
    return DAILY_METRICS_SQL.replace(_utc_date('"timestamp"'), day)


LOCAL_DAY_METRICS_SQL = _metrics_by_day("""CAST("timestamp" AT TIME ZONE 'America/New_York' AS DATE)""")

FEED_OUTAGES_SQL = f"""
WITH p AS (
  SELECT p.*, u.poll_id IS NOT NULL AS ok FROM price_polls p LEFT JOIN {_USABLE_POLLS} u USING (poll_id)),
r AS (SELECT *, count(*) FILTER (WHERE ok) OVER (ORDER BY ingested_at, poll_id) AS run FROM p),
n AS (SELECT run - 1 AS run, ingested_at AS recovered_at FROM r WHERE ok)
SELECT arg_min(poll_id, (ingested_at, poll_id)) AS first_poll_id, min(ingested_at) AS started_at, any_value(recovered_at) AS recovered_at,
       epoch_us(any_value(recovered_at)) / 60e6 - epoch_us(min(ingested_at)) / 60e6 AS minutes, count(*) AS n_polls,
       count(*) FILTER (WHERE status >= 400) AS n_http_error
FROM r LEFT JOIN n USING (run) WHERE NOT ok GROUP BY run
"""

RECONCILE_QUOTE_LAYERS_SQL = f"""
WITH u AS ({_USABLE_POLLS[1:-1]}),
f AS (SELECT *, row_number() OVER (PARTITION BY coin_id, "timestamp" ORDER BY ingested_at DESC, poll_id DESC) = 1 AS wins
      FROM ({FLATTEN_QUOTES_SQL})),
e AS (SELECT {_utc_date('u.ingested_at')} AS day, count(*) AS n_entries, count(*) FILTER (WHERE json_type(e.value) <> 'OBJECT') AS n_no_quote
      FROM u, json_each(u.body) e
      WHERE list_contains(string_split(u.vs_currency, ','), 'usd') AND NOT starts_with(e.key, '_') GROUP BY 1),
s AS (SELECT {_utc_date('ingested_at')} AS day, count(*) FILTER (WHERE NOT wins) AS n_superseded, count(*) FILTER (WHERE wins) AS n_silver
      FROM f GROUP BY 1),
p AS (SELECT {_utc_date('p.ingested_at')} AS day, count(*) AS n_polls, count(*) FILTER (WHERE u.poll_id IS NULL) AS n_unusable,
             count(*) FILTER (WHERE NOT list_contains(string_split(u.vs_currency, ','), 'usd')) AS n_no_usd
      FROM price_polls p LEFT JOIN u USING (poll_id) GROUP BY 1)
SELECT day, n_polls, n_unusable, n_no_usd, coalesce(n_entries, 0) AS n_entries, coalesce(n_no_quote, 0) AS n_no_quote,
       coalesce(n_superseded, 0) AS n_superseded, coalesce(n_silver, 0) AS n_silver
FROM p LEFT JOIN e USING (day) LEFT JOIN s USING (day)
"""

EXPLAIN_PRICE_MOVES_SQL = f"""
WITH {_MENTIONS.strip()},
c AS (SELECT coin_id, time_bucket(INTERVAL 1 HOUR, "timestamp") AS hour, arg_max(price_usd, "timestamp") AS close
      FROM ({DEDUPE_QUOTES_SQL}) WHERE price_usd > 0 AND "timestamp" IS NOT NULL GROUP BY ALL),
v AS (SELECT c.*, p.close AS prev_close, c.close / p.close - 1 AS move
      FROM c JOIN c p ON p.coin_id = c.coin_id AND p.hour = c.hour - INTERVAL 1 HOUR),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY coin_id ORDER BY abs(move) DESC, hour) AS INT) AS rank FROM v QUALIFY rank <= 10)
SELECT k.coin_id, k.rank, k.hour, k.prev_close, k.close, k.move, count(m.coin_id) AS n_headlines,
       avg(CAST(m.sentiment_score AS DOUBLE)) AS avg_sentiment,
       coalesce(list_sort(list(DISTINCT m.title) FILTER (WHERE m.title IS NOT NULL)), []) AS titles
FROM k LEFT JOIN m ON m.coin_id = k.coin_id AND m."timestamp" >= k.hour - INTERVAL 3 HOUR AND m."timestamp" < k.hour + INTERVAL 1 HOUR
GROUP BY ALL
"""

_DAY_CLOSES = f"""
c AS (SELECT coin_id, {_utc_date('"timestamp"')} AS day, arg_max(price_usd, "timestamp") AS close,
             max(ROW("timestamp", market_cap))[2] AS cap
      FROM ({DEDUPE_QUOTES_SQL}) WHERE price_usd > 0 AND "timestamp" IS NOT NULL GROUP BY ALL)"""

NEWS_EVENT_STUDY_SQL = f"""
WITH {_DAY_CLOSES.strip()},
r AS (SELECT c.coin_id, c.day, c.close / p.close - 1 AS ret FROM c JOIN c p ON p.coin_id = c.coin_id AND p.day = c.day - 1),
a AS (SELECT coin_id, day, ret - avg(ret) OVER (PARTITION BY day) AS ab FROM r),
s AS (
  SELECT CASE WHEN e.avg_sentiment > 0 THEN 'positive' ELSE 'negative' END AS direction, CAST(a.day - e.calc_date AS INT) AS day_offset,
         count(*) AS n_events, avg(ab) AS mean_abnormal, stddev_samp(ab) AS sd
  FROM ({ASSET_NEWS_SENTIMENT_SQL}) e JOIN a ON a.coin_id = e.coin_id AND abs(a.day - e.calc_date) <= 5
  WHERE e.avg_sentiment <> 0 GROUP BY 1, 2)
SELECT direction, day_offset, n_events, mean_abnormal, CASE WHEN sd > 0 THEN mean_abnormal / (sd / sqrt(n_events)) END AS t_stat,
       sum(mean_abnormal) OVER (PARTITION BY direction ORDER BY day_offset) AS cum_abnormal
FROM s
"""

MARKET_INDEX_SQL = f"""
WITH {_DAY_CLOSES.strip()},
d AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM (SELECT DISTINCT day FROM c)),
r AS (SELECT d.day, count(p.cap) AS n_assets, sum((c.close / p.close - 1) * p.cap) / sum(p.cap) AS ret
      FROM d LEFT JOIN c p ON p.day = d.before AND p.cap > 0
             AND EXISTS (FROM c x WHERE x.coin_id = p.coin_id AND x.day = d.day)
      LEFT JOIN c ON c.coin_id = p.coin_id AND c.day = d.day GROUP BY d.day)
SELECT r.day AS calc_date, n_assets, ret, 100 * product(1 + coalesce(ret, 0)) OVER (ORDER BY r.day) AS level,
       coalesce(avg_sentiment, 0.0) AS avg_sentiment, coalesce(news_volume, 0) AS news_volume
FROM r LEFT JOIN ({DAILY_SENTIMENT_SQL}) s ON s.calc_date = r.day
"""

_NORMALIZED_STORIES = f"""(SELECT norm, source, ts FROM (
  SELECT source, {_parsed('scraped_at')} AS ts, {_NORM} AS norm FROM raw_headlines WHERE title IS NOT NULL)
  WHERE ts IS NOT NULL AND length(norm) > 15)"""

WHO_REPORTS_FIRST_SQL = f"""
WITH f AS (SELECT norm, source, min(ts) AS ts FROM {_NORMALIZED_STORIES} GROUP BY ALL),
p AS (SELECT a.source, b.source AS other, (epoch_us(b.ts) - epoch_us(a.ts)) / 3600e6 AS lead
      FROM f a JOIN f b ON a.norm = b.norm AND a.source <> b.source)
SELECT source, other, count(*) AS n_shared, count(*) FILTER (WHERE lead > 0) AS n_first,
       list_sort(list(lead) FILTER (WHERE lead > 0))[CAST((count(*) FILTER (WHERE lead > 0) + 1) // 2 AS INT)] AS median_lead_hours
FROM p GROUP BY ALL
"""

SENTIMENT_PORTFOLIO_BACKTEST_SQL = f"""
WITH o AS (SELECT coin_id, {_utc_date('"timestamp"')} AS day, arg_min(price_usd, "timestamp") AS open
           FROM ({DEDUPE_QUOTES_SQL}) WHERE price_usd > 0 AND "timestamp" IS NOT NULL GROUP BY ALL),
r AS (SELECT coin_id, day, lead(open) OVER (PARTITION BY coin_id ORDER BY day) / open - 1 AS ret FROM o),
h AS (SELECT r.*, coalesce(sign(e.avg_sentiment), 0) AS pos
      FROM r LEFT JOIN ({ASSET_NEWS_SENTIMENT_SQL}) e ON e.coin_id = r.coin_id AND e.calc_date = r.day - 1 WHERE ret IS NOT NULL),
d AS (SELECT day AS calc_date, count(*) FILTER (WHERE pos > 0) AS n_long, count(*) FILTER (WHERE pos < 0) AS n_short,
             coalesce(avg(pos * ret) FILTER (WHERE pos <> 0), 0) AS ret, avg(ret) AS hold_ret FROM h GROUP BY day),
e AS (SELECT *, product(1 + ret) OVER (ORDER BY calc_date) AS equity, product(1 + hold_ret) OVER (ORDER BY calc_date) AS hold_equity FROM d)
SELECT *, equity / greatest(1, max(equity) OVER (ORDER BY calc_date)) - 1 AS drawdown FROM e
"""

HOURLY_MARKET_PANEL_SQL = f"""
WITH {_MENTIONS.strip()},
q AS (SELECT coin_id, "timestamp" AS ts, price_usd FROM ({DEDUPE_QUOTES_SQL}) WHERE price_usd > 0 AND "timestamp" IS NOT NULL),
h AS (SELECT coin_id, unnest(generate_series(time_bucket(INTERVAL 1 HOUR, min(ts)), time_bucket(INTERVAL 1 HOUR, max(ts)), INTERVAL 1 HOUR)) AS hour
      FROM q GROUP BY coin_id),
e AS (SELECT *, hour + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND AS last FROM h),
p AS (SELECT e.coin_id, hour, price_usd, (epoch_us(hour) + 3600e6 - epoch_us(ts)) / 60e6 AS age_minutes
      FROM e ASOF JOIN q ON q.coin_id = e.coin_id AND e.last >= q.ts),
r AS (SELECT *, price_usd / lag(price_usd) OVER w - 1 AS step, price_usd / lag(price_usd, 24) OVER w - 1 AS ret_24h,
             lead(price_usd, 24) OVER w / price_usd - 1 AS next_24h
      FROM p WINDOW w AS (PARTITION BY coin_id ORDER BY hour)),
v AS (SELECT *, CASE WHEN count(step) OVER w = 24 THEN stddev_samp(step) OVER w END AS volatility
      FROM r WINDOW w AS (PARTITION BY coin_id ORDER BY hour ROWS 23 PRECEDING)),
n AS (SELECT h.coin_id, h.hour, count(*) AS n_news, avg(CAST(sentiment_score AS DOUBLE)) AS avg_sentiment
      FROM h JOIN m ON m.coin_id = h.coin_id AND m."timestamp" >= h.hour - INTERVAL 23 HOUR AND m."timestamp" < h.hour + INTERVAL 1 HOUR
      GROUP BY ALL)
SELECT v.coin_id, v.hour, price_usd, age_minutes, ret_24h, next_24h, volatility, coalesce(n_news, 0) AS n_news,
       coalesce(avg_sentiment, 0) AS avg_sentiment
FROM v LEFT JOIN n ON n.coin_id = v.coin_id AND n.hour = v.hour
"""
