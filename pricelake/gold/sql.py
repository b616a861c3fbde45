"""Reference DuckDB SQL for the mart queries, used to compute expected results in tests."""

from pricelake.functions.sql import CHANNEL_EXPR, number

CHANGE_PCT_EXPR = number("trim(direction_pct, ' ')")
SNAPSHOT = f"""(
SELECT *, {CHANGE_PCT_EXPR} AS prev_1d_dir_pct, (dt // 100 % 100)::INT AS present_month
FROM region_prices WHERE dt = (SELECT max(dt) FROM region_prices)
)"""
ECO_QUOTES = """(
SELECT *, if(contains(market_nm, '-'), trim(split_part(market_nm, '-', 2), ' '), market_nm)
       AS market_category
FROM eco_prices WHERE price IS NOT NULL
)"""
PRICE_AGGREGATES = (
    "avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price"
)

_DIRECTION_EXPR = "if(direction_tp = '0', 'drop', 'rise') AS direction"


def _top_moves_sql(direction_code: str) -> str:
    columns = """item_nm, kind_nm, product_cls_unit, country_cd, country_nm, res_dt, base_dt, base_pr,
               prev_1d_dt, prev_1d_pr, prev_1d_dir_pct"""
    return f"""
    SELECT {columns}, row_number() OVER (
        PARTITION BY country_cd ORDER BY prev_1d_dir_pct DESC, product_no, {columns})::INT AS ranking
    FROM {SNAPSHOT} WHERE direction_tp = '{direction_code}' QUALIFY ranking <= 3
    """


def _daily_stats_sql(dimension_columns: str, required_column: str) -> str:
    return f"""
    SELECT res_dt, year, month, week_of_year, weekday_nm, weekend_yn, {dimension_columns}, category_nm, item_nm,
           kind_nm, rank_nm, {PRICE_AGGREGATES}, count(*) AS record_count,
           count(DISTINCT market_nm) AS market_count
    FROM market_prices WHERE price IS NOT NULL AND {required_column} IS NOT NULL GROUP BY ALL
    """


MART_LATEST_PRICES = f"""
SELECT product_no, category_nm, item_nm, kind_nm, product_cls_unit, country_cd, country_nm, res_dt,
       dt, base_dt, base_pr, prev_1d_dt, prev_1d_pr, direction_tp AS prev_1d_dir_tp,
       prev_1d_dir_pct, prev_1m_dt, prev_1m_pr, prev_1y_dt, prev_1y_pr
FROM {SNAPSHOT}
"""

MART_TOP_PRICE_DROPS = _top_moves_sql("0")
MART_TOP_PRICE_RISES = _top_moves_sql("1")

TAG_SNAPSHOT_SEASONS = f"""
SELECT p.product_no, p.category_nm, p.item_nm, p.kind_nm, p.country_nm, latitude, longitude,
       base_dt, base_pr, prev_1y_dt, prev_1y_pr, present_month, season, s.month AS season_month
FROM {SNAPSHOT} p LEFT JOIN region_coords USING (country_cd)
LEFT JOIN product_seasons s ON s.product_no = p.product_no AND s.month = present_month
"""

MART_IN_SEASON_PRODUCTS = f"{TAG_SNAPSHOT_SEASONS} WHERE season IS NOT NULL"
MART_CHANNEL_DAILY = _daily_stats_sql(f"{CHANNEL_EXPR} AS channel_type", "market_nm")
MART_REGION_DAILY = _daily_stats_sql("country_cd, country_nm", "country_nm")

MART_ECO_STATS = f"""
SELECT res_dt, item_cd, item_nm, market_category, count(*) AS record_count, {PRICE_AGGREGATES},
       year, month
FROM {ECO_QUOTES} GROUP BY ALL
"""

MART_ITEM_RECORD_COUNTS = """
SELECT res_dt, year, month, product_cls_nm, item_nm, count(*) AS record_count
FROM category_prices WHERE year = 2025 AND month = 12
GROUP BY ALL ORDER BY res_dt, product_cls_nm, item_nm LIMIT 100
"""

RANK_PRICE_MOVES = f"""
SELECT country_cd, {_DIRECTION_EXPR}, row_number() OVER (
           PARTITION BY country_cd, direction_tp
           ORDER BY prev_1d_dir_pct DESC, product_no, base_pr, prev_1d_pr)::INT AS ranking,
       product_no, base_pr, prev_1d_pr, prev_1d_dir_pct
FROM {SNAPSHOT} WHERE direction_tp IN ('0', '1')
"""

TOP_MOVERS_HISTORY = f"""
SELECT dt, country_cd, {_DIRECTION_EXPR}, row_number() OVER (
           PARTITION BY dt, country_cd, direction_tp
           ORDER BY {CHANGE_PCT_EXPR} DESC, product_no, base_pr)::INT AS ranking,
       product_no, base_pr, {CHANGE_PCT_EXPR} AS prev_1d_dir_pct
FROM region_prices WHERE direction_tp IN ('0', '1') QUALIFY ranking <= 3
"""

_MOVER_CHECKS = """
count(*) - count(country_cd) AS not_null_country_cd, count(*) - count(ranking) AS not_null_ranking,
(SELECT count(*) FROM (SELECT 1 FROM mart GROUP BY country_cd, ranking HAVING count(*) > 1))
AS unique_ranking, (count(*) = 0)::BIGINT AS not_empty
"""
_SEASON_CHECKS = """
count(*) - count(latitude) AS not_null_latitude, count(*) - count(longitude) AS not_null_longitude,
count(*) FILTER (present_month <> season_month) AS months_equal, (count(*) = 0)::BIGINT AS not_empty
"""
_SNAPSHOT_CHECKS = (
    f"(count(*) <> (SELECT count(*) FROM {SNAPSHOT}))::BIGINT AS row_count_matches"
)

_MARTS = {
    "mart_latest_prices": (MART_LATEST_PRICES, _SNAPSHOT_CHECKS),
    "mart_top_price_drops": (MART_TOP_PRICE_DROPS, _MOVER_CHECKS),
    "mart_top_price_rises": (MART_TOP_PRICE_RISES, _MOVER_CHECKS),
    "mart_in_season_products": (MART_IN_SEASON_PRODUCTS, _SEASON_CHECKS),
    "mart_channel_daily": (MART_CHANNEL_DAILY, None),
    "mart_region_daily": (MART_REGION_DAILY, None),
    "mart_eco_stats": (MART_ECO_STATS, None),
    "mart_item_record_counts": (MART_ITEM_RECORD_COUNTS, None),
}

CHECK_GOLD_MARTS = " UNION ALL ".join(f"""(
    WITH mart AS ({mart_sql})
    SELECT '{name}' AS mart, check_name, violations, violations = 0 AS passed
    FROM (SELECT {checks} FROM mart) UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
    )""" for name, (mart_sql, checks) in _MARTS.items() if checks)

MART_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS mart, count(*) AS row_count FROM ({mart_sql})"
    for name, (mart_sql, _) in _MARTS.items()
)

REFRESH_GOLD = f"""
SELECT mart, row_count, coalesce(sum(violations), 0)::BIGINT AS violation_count
FROM ({MART_SIZES}) LEFT JOIN ({CHECK_GOLD_MARTS}) USING (mart) GROUP BY ALL
"""
