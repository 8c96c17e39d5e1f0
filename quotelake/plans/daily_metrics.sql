-- Daily metrics over the silver views: each asset's day with what the news said on that day.
-- Means are exact decimals, rounded half away from zero; a day without news is neutral.
WITH asset_day AS (
    SELECT to_date(`timestamp`) AS calc_date, coin_id, max(volume_24h) AS peak_volume,
           avg(CAST(price_usd AS DECIMAL(38, 20))) AS mean_price
    FROM silver_market
    GROUP BY ALL
), told AS (
    SELECT *, (
        SELECT struct(avg(CAST(sentiment_score AS DECIMAL(38, 20))) AS tone, count(*) AS titles)
        FROM silver_news
        WHERE to_date(silver_news.`timestamp`) = asset_day.calc_date
    ) AS news
    FROM asset_day
)
SELECT calc_date, coin_id, CAST(round(mean_price, 2) AS DOUBLE) AS price_usd, peak_volume,
       CAST(coalesce(round(news.tone, 4), 0) AS DOUBLE) AS sentiment_index, coalesce(news.titles, 0) AS news_count
FROM told
