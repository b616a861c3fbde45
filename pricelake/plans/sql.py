"""DuckDB reference queries that give the expected results of the end-to-end jobs in tests."""

from pricelake.functions.sql import PRODUCT_CODE_COLUMNS
from pricelake.gold.sql import ECO_QUOTES, MART_REGION_DAILY, MART_SIZES
from pricelake.ingest.sql import (
    COLLECT_ECO_FEED,
    FETCH_WITH_RETRIES,
    category_documents_sql,
    eco_responses,
    product_leaves_sql,
    market_documents_sql,
    region_documents_sql,
    upsert_documents_sql,
)
from pricelake.reports.sql import CHANNEL_COMPARISON
from pricelake.silver.sql import (
    SILVER_MARKET_PRICES,
    category_prices_sql,
    eco_prices_sql,
    merged_market_prices_sql,
    market_prices_sql,
    region_prices_sql,
    overwrite_days_sql,
)


def _substitute_tables(query: str, **overrides: str) -> str:
    """Wrap a query in CTEs that shadow the named tables with the given subqueries."""
    materialized_ctes = ", ".join(
        f"new_{name} AS MATERIALIZED ({subquery})"
        for name, subquery in overrides.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM new_{name})" for name in overrides)
    return f"WITH {materialized_ctes} SELECT * FROM (WITH {alias_ctes} SELECT * FROM ({query}))"


def _raw_day_sql(landed_sql: str, day: str) -> str:
    return f"(FROM {upsert_documents_sql(landed_sql)} WHERE split_part(object_key, '/', 3) = 'dt={day}')"


_RUN_FILTER = "run_mode = 'scheduled' AND run_date = DATE '2026-01-13'"

DAILY_RUN = _substitute_tables(
    f"""
    SELECT 'market_prices' AS table_name, count(*) AS row_count FROM market_prices
    UNION ALL SELECT 'region_prices', count(*) FROM region_prices
    UNION ALL SELECT 'category_prices', count(*) FROM category_prices
    UNION ALL {MART_SIZES}
    """,
    category_prices=overwrite_days_sql(
        "category_prices",
        category_prices_sql(
            _raw_day_sql(category_documents_sql(_RUN_FILTER), "2026-01-12")
        ),
    ),
    market_prices=merged_market_prices_sql(
        _raw_day_sql(market_documents_sql(_RUN_FILTER), "2026-01-03")
    ),
    region_prices=overwrite_days_sql(
        "region_prices",
        f"FROM ({region_prices_sql(upsert_documents_sql(region_documents_sql(_RUN_FILTER)))}) WHERE branch = 'main'",
    ),
)

_FETCH_OUTCOMES = f"""
SELECT o.*, r.fetched_at, f.run_mode, f.run_date, f.request
FROM ({FETCH_WITH_RETRIES}) o JOIN feed_responses r USING (response_id)
JOIN feed_responses f ON f.request_id = o.request_id
QUALIFY row_number() OVER (PARTITION BY o.request_id ORDER BY f.attempt, f.response_id) = 1
"""

INGEST_ALL_FEEDS = _substitute_tables(
    f"""
    SELECT object_key, split_part(object_key, '/', 2) AS feed, response_id FROM (
        ({category_documents_sql("true")}) UNION ALL ({region_documents_sql("true")})
        UNION ALL ({market_documents_sql("true")})
        UNION ALL
        SELECT object_key, last(response_id ORDER BY run_date, fetched_at, response_id), NULL
        FROM ({eco_responses("true")}) WHERE object_key IS NOT NULL GROUP BY object_key
    )
    """,
    feed_responses=_FETCH_OUTCOMES,
)

_LEAF_COLUMNS = "category_cd, item_cd, kind_cd, rank_cd"
_ECO_PLAN = (
    f"(SELECT DISTINCT {_LEAF_COLUMNS} FROM ({product_leaves_sql('eco_codes')}))"
)
_MARKET_PLAN = f"""(
SELECT DISTINCT country_cd, {_LEAF_COLUMNS} FROM region_names, ({product_leaves_sql("retail_codes")})
)"""


def _planned_outcomes_sql(responses_sql: str, plan_sql: str, join_keys: str) -> str:
    planned_sql = f"FROM (SELECT *, request.* FROM {responses_sql}) SEMI JOIN {plan_sql} USING ({join_keys})"
    return _substitute_tables(_FETCH_OUTCOMES, feed_responses=planned_sql)


# For each run and each raw day it writes to, a snapshot of that day's documents after the run.
# The run date is stored in the object key's region segment so that it survives cleaning.
_ECO_LOADS = f"""(
WITH landed AS (FROM ({eco_responses("true")}) WHERE object_key IS NOT NULL),
loads AS (SELECT DISTINCT run_date AS load, split_part(object_key, '/', 3) AS day FROM landed),
versions AS (
    SELECT object_key, run_date, fetched_at, response_id, body AS payload FROM landed
    UNION ALL BY NAME FROM eco_documents
)
SELECT replace(object_key, day || '/', day || '/country=' || load || '/') AS object_key, payload
FROM versions JOIN loads
  ON split_part(object_key, '/', 3) = day AND coalesce(run_date <= load, true)
QUALIFY row_number() OVER (
    PARTITION BY load, versions.object_key ORDER BY run_date DESC, fetched_at DESC, response_id DESC
) = 1
)"""

_ECO_HISTORIES = f"""
FROM (SELECT DISTINCT run_date FROM eco_responses) JOIN (
    SELECT *, country_cd::DATE AS load FROM ({eco_prices_sql(_ECO_LOADS)})
    UNION ALL BY NAME SELECT *, DATE '-infinity' AS load FROM eco_prices
) ON load <= run_date
QUALIFY load = max(load) OVER (PARTITION BY run_date, dt)
"""

_ECO_SIZES = f"""
FROM (SELECT run_date, count(*) AS row_count, sum(price) AS price_sum FROM eco_prices GROUP BY ALL)
LEFT JOIN (
    SELECT run_date, count(DISTINCT (res_dt, item_cd, item_nm, market_category, year, month))
           AS mart_rows
    FROM {ECO_QUOTES} GROUP BY ALL
) USING (run_date)
"""

ECO_WEEKLY_RUN = _substitute_tables(
    f"""
    SELECT run_date, (SELECT count(*) FROM {_ECO_PLAN}) AS planned_count,
           (SELECT count(*) FROM {_ECO_PLAN}) - coalesce(answered, 0) AS unanswered_count,
           coalesce(COLUMNS('^(new|overwrite|rejected|row)_count'), 0), price_sum,
           coalesce(mart_rows, 0) AS mart_rows
    FROM (SELECT DISTINCT run_date FROM eco_responses)
    LEFT JOIN (
        SELECT run_date, count(DISTINCT ({_LEAF_COLUMNS})) AS answered
        FROM (SELECT run_date, request.* FROM feed_responses WHERE outcome = 'ok') GROUP BY ALL
    ) USING (run_date)
    LEFT JOIN ({COLLECT_ECO_FEED}) USING (run_date)
    LEFT JOIN ({_substitute_tables(_ECO_SIZES, eco_prices=_ECO_HISTORIES)}) USING (run_date)
    """,
    feed_responses=_planned_outcomes_sql("eco_responses", _ECO_PLAN, _LEAF_COLUMNS),
    raw_documents="FROM eco_documents",
)

_BACKFILL_CALLS = """(
FROM feed_responses WHERE feed = 'api-17' AND run_mode = 'backfill'
AND request.start_day = '2025-12-08' AND request.end_day = '2026-01-02'
)"""
_BACKFILLED = market_prices_sql(
    upsert_documents_sql(market_documents_sql("true")),
    "raw_day BETWEEN '2025-12-08' AND '2026-01-02'",
)

MARKET_BACKFILL_RUN = _substitute_tables(
    f"""
    WITH cleaned AS MATERIALIZED (
        SELECT *, dt BETWEEN 20251208 AND 20260102 AS in_range FROM ({_BACKFILLED})
    ), history AS (
        FROM (FROM cleaned WHERE in_range UNION ALL BY NAME FROM market_prices)
        QUALIFY in_range OR count(in_range) OVER (PARTITION BY dt, country_cd, {PRODUCT_CODE_COLUMNS}) = 0
    )
    SELECT country_cd, count(planned) AS planned_count, count(DISTINCT answered) AS answered_count,
           count(set_aside) AS set_aside_count, count(dt) AS row_count, sum(price) AS price_sum
    FROM (
        SELECT country_cd FROM region_names
        UNION ALL BY NAME SELECT country_cd, 1 AS planned FROM {_MARKET_PLAN}
        UNION ALL BY NAME SELECT request.country_cd, request AS answered FROM feed_responses
        WHERE (body ->> '$.data.error_code') = '000'
        UNION ALL BY NAME SELECT country_cd, 1 AS set_aside FROM cleaned WHERE NOT in_range
        UNION ALL BY NAME SELECT country_cd, dt, price FROM history
    ) GROUP BY ALL
    """,
    feed_responses=_planned_outcomes_sql(
        _BACKFILL_CALLS, _MARKET_PLAN, f"country_cd, {_LEAF_COLUMNS}"
    ),
)

_BRANCHES = overwrite_days_sql(
    "(SELECT 'main' AS branch, * FROM region_prices)",
    region_prices_sql(upsert_documents_sql(region_documents_sql("true"))),
    key="branch, dt",
)

REGION_FEED_TO_SILVER = f"""
SELECT branch, dt, country_cd, count(*) AS row_count, count(item_cd) AS coded_count,
       sum(base_pr) AS base_pr_sum
FROM {_BRANCHES} GROUP BY ALL
"""

RAW_TO_CHANNEL_COMPARISON = _substitute_tables(
    CHANNEL_COMPARISON, market_prices=SILVER_MARKET_PRICES
)

REFRESH_REGION_MART_DAYS = _substitute_tables(
    MART_REGION_DAILY,
    market_prices=overwrite_days_sql("market_prices", SILVER_MARKET_PRICES),
)
