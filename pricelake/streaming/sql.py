"""DuckDB reference queries for the final output of the streaming jobs, used in tests."""

from pricelake.gold.sql import MART_CHANNEL_DAILY
from pricelake.ingest.sql import market_documents_sql, upsert_documents_sql
from pricelake.silver.sql import (
    category_prices_sql,
    merged_market_prices_sql,
    market_prices_sql,
    region_prices_sql,
    overwrite_days_sql,
)
from pricelake.sources.sql import CORRECTED_STORE
from pricelake.trends.sql import SHELF_DAILY_PRICES

STREAM_CATEGORY_SILVER = category_prices_sql()
STREAM_MARKET_SILVER = market_prices_sql()
STREAM_REGION_SNAPSHOTS = region_prices_sql(every_day=True)
STREAM_MARKET_CORRECTIONS = market_prices_sql(
    upsert_documents_sql(market_documents_sql("true"))
)
STREAM_CHANNEL_DAILY = MART_CHANNEL_DAILY

_SNAPSHOTS = overwrite_days_sql(
    "(SELECT 'main' AS branch, * FROM region_prices)",
    region_prices_sql(CORRECTED_STORE, every_day=True),
    key="branch, dt",
)

# Assumes that no stored day is only temporarily superseded.
REFRESH_SILVER = f"""
SELECT table_name, dt, country_cd, count(*) AS row_count, sum(price) AS price_sum FROM (
    SELECT 'market_prices' AS table_name, dt, country_cd, price
    FROM {merged_market_prices_sql(CORRECTED_STORE)}
    UNION ALL SELECT 'category_prices', dt, country_cd, base_pr
    FROM {overwrite_days_sql("category_prices", category_prices_sql(CORRECTED_STORE))}
    UNION ALL SELECT if(branch = 'main', 'region_prices', branch), dt, country_cd, base_pr
    FROM {_SNAPSHOTS}
) GROUP BY ALL
"""

STREAM_LATEST_QUOTES = f"""
SELECT product_no, country_cd, market_nm, days[1] AS last_dt, prices[1] AS last_price,
       days[2] AS prev_dt, prices[2] AS prev_price,
       CASE sign(last_price - prev_price) WHEN -1 THEN '0' WHEN 1 THEN '1' WHEN 0 THEN '2' END
       AS direction_tp
FROM (
    SELECT product_no, country_cd, market_nm, list(res_dt ORDER BY res_dt DESC) AS days,
           list(price ORDER BY res_dt DESC) AS prices
    FROM {SHELF_DAILY_PRICES} GROUP BY ALL
)
"""

STREAM_FEED_HEALTH = """
SELECT feed, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       count(*) AS call_count, count(*) FILTER (attempt > 1) AS retry_count,
       count(*) - count(http_status) AS timeout_count,
       count(*) FILTER (http_status BETWEEN 400 AND 499) AS client_error_count,
       count(*) FILTER (http_status >= 500) AS server_error_count, avg(elapsed_ms) AS avg_elapsed_ms
FROM (SELECT DISTINCT * FROM feed_responses) GROUP BY ALL
"""
