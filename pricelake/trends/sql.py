"""DuckDB reference queries for the exact trend analyses, used in tests."""

_WEEK = "date_trunc('week', res_dt)::DATE"


def _aggregate_prices_sql(group_cols: str, agg_func: str) -> str:
    return f"""(
    FROM (SELECT {group_cols}, {agg_func}(price) AS price FROM market_prices WHERE price > 0 GROUP BY ALL)
    WHERE COLUMNS(*) IS NOT NULL
    )"""


_REGION_DAILY_PRICES = _aggregate_prices_sql("product_no, country_cd, res_dt", "avg")
SHELF_DAILY_PRICES = _aggregate_prices_sql(
    "product_no, country_cd, market_nm, res_dt", "min"
)


def _asof_join_sql(alias: str, interval: str) -> str:
    return f"""
    ASOF LEFT JOIN days {alias} ON {alias}.product_no = now.product_no
    AND {alias}.country_cd = now.country_cd AND (now.res_dt - INTERVAL {interval})::DATE >= {alias}.res_dt
    """


PRICE_LOOKBACKS = f"""
WITH days AS {_REGION_DAILY_PRICES}
SELECT now.product_no, now.country_cd, now.res_dt, now.price AS base_pr, d.price AS prev_1d_pr,
       w.price AS prev_1w_pr, f.price AS prev_2w_pr, m.price AS prev_1m_pr,
       CASE sign(round(base_pr - prev_1d_pr, 6))
           WHEN -1 THEN '0' WHEN 1 THEN '1' WHEN 0 THEN '2' END AS direction_tp,
       100 * abs(round(base_pr - prev_1d_pr, 6)) / prev_1d_pr AS direction_pct
FROM days now
{_asof_join_sql("d", "1 DAY")} {_asof_join_sql("w", "7 DAY")} {_asof_join_sql("f", "14 DAY")} {_asof_join_sql("m", "1 MONTH")}
"""

ROLLING_PRICE_STATS = f"""
WITH days AS {_REGION_DAILY_PRICES}
SELECT product_no, country_cd, now.res_dt, now.price AS day_price,
       avg(past.price) FILTER (now.res_dt - past.res_dt < 7) AS avg_7d, avg(past.price) AS avg_28d,
       min(past.price) AS low_28d, max(past.price) AS high_28d, count(*) AS days_28d
FROM days now JOIN days past USING (product_no, country_cd)
WHERE now.res_dt - past.res_dt BETWEEN 0 AND 27 GROUP BY ALL
"""

FILL_PRICE_GAPS = f"""
WITH days AS {SHELF_DAILY_PRICES}
SELECT product_no, country_cd, market_nm, res_dt + age::INT AS price_dt,
       arg_min(price, age) AS price, min(age)::INT AS age_days
FROM days, range(7) ages(age) WHERE price_dt <= (SELECT max(res_dt) FROM days) GROUP BY ALL
"""

PRICE_SPELLS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product_no, country_cd, market_nm ORDER BY res_dt)
         - row_number() OVER (PARTITION BY product_no, country_cd, market_nm, price ORDER BY res_dt)
         AS spell
    FROM {SHELF_DAILY_PRICES}
), spells AS (
    SELECT product_no, country_cd, market_nm, min(res_dt) AS first_dt, max(res_dt) AS last_dt,
           price, count(*) AS survey_days
    FROM numbered GROUP BY product_no, country_cd, market_nm, price, spell
)
SELECT *, lag(price) OVER shelf AS prev_price, lead(first_dt) OVER shelf AS next_dt
FROM spells WINDOW shelf AS (PARTITION BY product_no, country_cd, market_nm ORDER BY first_dt)
"""

PRICE_OUTLIERS = f"""
SELECT *, median(abs(price - median_price)) OVER (PARTITION BY product_no, {_WEEK}) AS mad FROM (
    SELECT res_dt, product_no, country_cd, market_nm, price,
           median(price) OVER (PARTITION BY product_no, {_WEEK}) AS median_price
    FROM market_prices WHERE price IS NOT NULL AND res_dt IS NOT NULL AND product_no IS NOT NULL
) QUALIFY abs(price - median_price) > greatest(6 * mad, median_price / 2)
"""

WEEKLY_PRICE_ROLLUP = f"""
SELECT week_start, CASE grouping(category_cd, item_cd, kind_cd)
           WHEN 0 THEN 'kind' WHEN 1 THEN 'item' WHEN 3 THEN 'category' ELSE 'total' END AS level,
       category_cd, item_cd, kind_cd, count(*) AS record_count, avg(price) AS avg_price,
       min(price) AS min_price, max(price) AS max_price, count(DISTINCT country_cd) AS region_count
FROM (SELECT *, {_WEEK} AS week_start FROM market_prices)
WHERE price IS NOT NULL AND res_dt IS NOT NULL
GROUP BY week_start, ROLLUP (category_cd, item_cd, kind_cd)
"""

_SHELF_KEY = "category_cd, product_no, country_cd, market_nm"

CATEGORY_PRICE_INDEX = f"""
WITH weeks AS {_aggregate_prices_sql(f"{_SHELF_KEY}, {_WEEK} AS week_start", "avg")}
SELECT *, 100 * product(link) OVER (PARTITION BY category_cd ORDER BY week_start) AS price_index
FROM (
    SELECT category_cd, week_start, count(before) AS matched_series,
           coalesce(geomean(price / before), 1) AS link
    FROM weeks NATURAL LEFT JOIN (
        SELECT {_SHELF_KEY}, week_start + 7 AS week_start, price AS before FROM weeks)
    GROUP BY category_cd, week_start
)
"""
