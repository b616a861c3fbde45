"""DuckDB SQL reference queries that give the expected results of the data quality audits."""

from pricelake.functions.sql import (
    PRODUCT_CODE_COLUMNS,
    parse_price_lenient,
    parse_price_strict,
    strip,
)
from pricelake.gold.sql import CHANGE_PCT_EXPR
from pricelake.ingest.sql import CLASSIFY_RESPONSES, MARKET_TARGETS, PLAN_FEED_REQUESTS
from pricelake.silver.sql import (
    PADDED_PRODUCTS,
    SILVER_MARKET_PRICES,
    parsed_market_documents,
    market_elements,
)

FIND_DUPLICATE_QUOTES = f"""
SELECT res_dt, country_cd, market_nm, {PRODUCT_CODE_COLUMNS}, count(*) AS cnt,
       count(DISTINCT price) AS price_count, min(price) AS min_price, max(price) AS max_price
FROM market_prices GROUP BY ALL HAVING cnt > 1
"""

CHECK_DIMENSION_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS check_name, concat_ws('|', {key}) AS key_value, count(*) AS cnt
    FROM (SELECT {key} FROM {table}) WHERE COLUMNS(*) IS NOT NULL GROUP BY {key} HAVING cnt > 1
    """
    for name, table, key in [
        ("product_no", "product_dim", "product_no"),
        ("product_codes", PADDED_PRODUCTS, PRODUCT_CODE_COLUMNS),
        ("season_month", "product_seasons", "product_no, month"),
        ("region_code", "region_coords", "country_cd"),
    ]
)

CHECK_REQUIRED_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, dt, '{column}' AS column_name,
           count(*) - count({column}) AS null_count, count(*) AS row_count
    FROM {table} GROUP BY dt HAVING null_count > 0
    """
    for table, extra_columns in {
        "market_prices": ["product_no", "market_nm", "price"],
        "region_prices": ["product_no", "base_pr"],
        "eco_prices": ["market_nm", "price"],
        "category_prices": ["base_pr"],
    }.items()
    for column in ["res_dt", "country_cd", "item_nm", *extra_columns]
)

FIND_UNLISTED_PRODUCTS = f"""
SELECT {PRODUCT_CODE_COLUMNS}, count(*) AS row_count, count(DISTINCT country_cd) AS region_count,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM market_prices ANTI JOIN {PADDED_PRODUCTS} USING ({PRODUCT_CODE_COLUMNS}) GROUP BY ALL
"""

AUDIT_PRICE_DIRECTIONS = f"""
SELECT dt, country_cd, product_no, base_pr, prev_1d_pr, direction_tp,
       CASE WHEN base_pr < prev_1d_pr THEN '0' WHEN base_pr > prev_1d_pr THEN '1' ELSE '2' END
       AS expected_tp,
       {CHANGE_PCT_EXPR} AS given_pct, 100 * abs(base_pr - prev_1d_pr) / prev_1d_pr AS expected_pct,
       CASE WHEN direction_tp IS DISTINCT FROM expected_tp THEN 'direction'
            WHEN given_pct IS NULL THEN 'unreadable'
            WHEN round(abs(given_pct - expected_pct), 6) > 0.1 THEN 'percent' END AS problem
FROM region_prices WHERE base_pr IS NOT NULL AND prev_1d_pr > 0 AND problem IS NOT NULL
"""

RECONCILE_FEED_PRICES = f"""
WITH published AS (
    SELECT * EXCLUDE base_pr, avg(base_pr) AS published_price
    FROM (SELECT res_dt, country_cd, {PRODUCT_CODE_COLUMNS}, base_pr FROM category_prices)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
), shelf AS (
    SELECT res_dt, country_cd AS region, {PRODUCT_CODE_COLUMNS}, price FROM market_prices
)
SELECT *, published_price / nullif(market_price, 0) AS price_ratio FROM (
    SELECT published.*, avg(price) FILTER (country_cd IN ('all', region)) AS market_price,
           count(price) FILTER (country_cd IN ('all', region)) AS market_records
    FROM published LEFT JOIN shelf USING (res_dt, {PRODUCT_CODE_COLUMNS}) GROUP BY ALL
)
"""

_QUOTE_KEY = f"struct_pack(dt, country_cd, market_nm, {PRODUCT_CODE_COLUMNS})"

MARKET_PRICE_REVISIONS = f"""
WITH cleaned AS MATERIALIZED ({SILVER_MARKET_PRICES}), old AS (
    SELECT {_QUOTE_KEY} AS quote, min(price) AS old_price
    FROM market_prices WHERE dt IN (SELECT dt FROM cleaned) GROUP BY ALL
), new AS (
    SELECT {_QUOTE_KEY} AS quote, min(price) AS new_price
    FROM cleaned WHERE dt IN (SELECT dt FROM market_prices) GROUP BY ALL
)
SELECT unnest(coalesce(old.quote, new.quote)),
       CASE WHEN old.quote IS NULL THEN 'added' WHEN new.quote IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       old_price, new_price
FROM old FULL JOIN new ON old.quote IS NOT DISTINCT FROM new.quote
WHERE change_type <> 'changed' OR old_price IS DISTINCT FROM new_price
"""

RAW_STORE_INVENTORY = """
SELECT if(filed, parts[2], NULL) AS feed, if(filed, parts[3][4:], NULL) AS raw_dt,
       count(*) AS file_count, sum(strlen(payload))::BIGINT AS payload_bytes,
       count(*) FILTER (stray) AS stray_count,
       count(*) FILTER (NOT stray AND shape NOT IN ('OBJECT', 'ARRAY')) AS broken_count,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM (
    SELECT *, string_split(object_key, '/') AS parts, NOT suffix(object_key, '.json') AS stray,
           len(parts) > 3 AND parts[1] = 'raw' AND prefix(parts[3], 'dt=') AS filed,
           coalesce(json_type(TRY_CAST(payload AS JSON)), '') AS shape
    FROM raw_documents
) GROUP BY ALL
"""

AUDIT_PRICE_TEXT = f"""
SELECT raw_day,
       CASE WHEN coalesce({strip("price")}, '') IN ('', '-') THEN 'missing'
            WHEN {parse_price_strict("price")} IS NOT NULL THEN 'clean'
            WHEN {parse_price_lenient("price")} IS NOT NULL THEN 'spaced' ELSE 'junk' END AS outcome,
       count(*) AS value_count, sum({parse_price_lenient("price")}) AS price_sum
FROM (SELECT raw_day, e ->> 'price' AS price FROM {market_elements()}) GROUP BY ALL
"""

RECONCILE_MARKET_LOAD = f"""
WITH listings AS (SELECT {PRODUCT_CODE_COLUMNS}, count(*) AS matches FROM {PADDED_PRODUCTS} GROUP BY ALL)
SELECT raw_day, count(skipped) AS file_count, count(*) FILTER (skipped) AS skipped_files,
       count(summary) AS element_count, count(*) FILTER (summary) AS summary_count,
       count(*) FILTER (NOT summary AND matches IS NULL) AS unmatched_count,
       coalesce(sum(matches - 1) FILTER (NOT summary), 0)::BIGINT AS extra_count,
       element_count - summary_count + extra_count AS silver_count
FROM (
    SELECT raw_day, json_type(doc) IS DISTINCT FROM 'ARRAY' AS skipped FROM {parsed_market_documents()}
    UNION ALL BY NAME
    SELECT raw_day, coalesce(e ->> 'countyname', '') IN ('평균', '평년') AS summary, matches
    FROM {market_elements()} LEFT JOIN listings USING ({PRODUCT_CODE_COLUMNS})
) GROUP BY raw_day
"""

FIND_MISSING_DOCUMENTS = f"""
WITH missing AS (
    SELECT t.*, DATE '2025-12-31' + n::INT AS day FROM ({MARKET_TARGETS}) t, range(10) days(n)
    WHERE concat('raw/api-17/dt=', day, '/product_cls=01/country=', country_cd, '/category=',
                 category_cd, '/item=', item_cd, '/kind=', kind_cd, '/product_rank=', rank_cd,
                 '/data.json')
    NOT IN (SELECT object_key FROM raw_documents
            WHERE json_array_length(TRY_CAST(payload AS JSON)) > 0)
)
SELECT country_cd, category_cd, item_cd, kind_cd, rank_cd, min(day) AS start_day,
       max(day) AS end_day, count(*)::INT AS day_count
FROM (
    SELECT *, day - row_number() OVER (
        PARTITION BY country_cd, category_cd, item_cd, kind_cd, rank_cd ORDER BY day)::INT AS run
    FROM missing
) GROUP BY country_cd, category_cd, item_cd, kind_cd, rank_cd, run
"""

_REQUEST_KEY = (
    "struct_pack(run_date, feed, country_cd, category_cd, item_cd, kind_cd, rank_cd)"
)

FIND_UNANSWERED_REQUESTS = f"""
WITH verdicts AS (
    SELECT {_REQUEST_KEY} AS asked, * FROM (
        SELECT *, request.* FROM feed_responses NATURAL JOIN ({CLASSIFY_RESPONSES})
    ) WHERE run_mode = 'scheduled'
)
SELECT plan.* EXCLUDE planned,
       coalesce(last(reason ORDER BY fetched_at, response_id), 'not_asked') AS reason
FROM (SELECT *, {_REQUEST_KEY} AS planned FROM ({PLAN_FEED_REQUESTS})) plan
LEFT JOIN verdicts ON planned IS NOT DISTINCT FROM asked
GROUP BY ALL HAVING count(*) FILTER (accepted) = 0
"""

FIND_SNAPSHOT_GAPS = """
SELECT snapshot.dt, country_cd, max(seen.dt) AS last_seen_dt
FROM (SELECT DISTINCT dt FROM region_prices) snapshot
JOIN (SELECT DISTINCT dt, country_cd FROM region_prices) seen ON seen.dt <= snapshot.dt
WHERE country_cd IS NOT NULL GROUP BY ALL HAVING last_seen_dt < snapshot.dt
"""
