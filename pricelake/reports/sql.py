"""DuckDB SQL reference queries that produce the expected report results for tests."""

from pricelake.functions.sql import CHANNEL_EXPR, round_to_won
from pricelake.gold.sql import (
    ECO_QUOTES,
    MART_CHANNEL_DAILY,
    MART_REGION_DAILY,
    MART_TOP_PRICE_DROPS,
    MART_TOP_PRICE_RISES,
    PRICE_AGGREGATES,
    SNAPSHOT,
)

_ROLLUP_AGGREGATES = """
avg(avg_price) AS avg_price, min(min_price) AS min_price, max(max_price) AS max_price,
sum(record_count)::BIGINT AS total_records
"""


def _channel_stats_sql(condition: str) -> str:
    return f"""
    SELECT item_nm, kind_nm, channel_type, {_ROLLUP_AGGREGATES}
    FROM ({MART_CHANNEL_DAILY}) WHERE {condition} GROUP BY ALL
    """


def _channel_gaps_sql(condition: str) -> str:
    return f"""
    WITH stats AS ({_channel_stats_sql(condition)})
    SELECT s.item_nm, s.kind_nm, round(s.avg_price, 6) AS supermarket_price,
           round(t.avg_price, 6) AS traditional_price,
           round(s.avg_price - t.avg_price, 6) AS price_diff,
           s.total_records AS supermarket_records, t.total_records AS traditional_records
    FROM stats s JOIN stats t ON s.item_nm = t.item_nm AND s.kind_nm IS NOT DISTINCT FROM t.kind_nm
    WHERE s.channel_type = '유통' AND t.channel_type = '전통'
    """


CHANNEL_STATS = _channel_stats_sql("true")
CHANNEL_COMPARISON = _channel_gaps_sql("true")

CHANNEL_COMPARISON_FOR_DAY = f"""
SELECT row_number() OVER (ORDER BY abs(price_diff) DESC, item_nm, kind_nm)::INT AS position, *
FROM ({_channel_gaps_sql("res_dt = DATE '2025-12-29' AND category_nm = '푸성귀류'")})
QUALIFY position <= 20
"""

_ROUNDED_GAPS = f"""(
SELECT item_nm, kind_nm, {round_to_won("supermarket_price")} AS supermarket_price,
       {round_to_won("traditional_price")} AS traditional_price, {round_to_won("price_diff")} AS gap
FROM ({CHANNEL_COMPARISON})
)"""

CHANNEL_SUMMARY = f"""
SELECT count(*) AS product_count, avg(supermarket_price) AS avg_supermarket_price,
       avg(traditional_price) AS avg_traditional_price, avg(gap) AS avg_price_diff
FROM {_ROUNDED_GAPS}
"""

CHEAPEST_BY_CHANNEL = f"""
SELECT if(gap < 0, '유통', '전통') AS cheaper_channel,
       row_number() OVER (PARTITION BY gap < 0 ORDER BY abs(gap) DESC, item_nm, kind_nm)::INT
       AS ranking, * EXCLUDE gap, abs(gap) AS saving
FROM {_ROUNDED_GAPS} WHERE gap <> 0 QUALIFY ranking <= 3
"""

MATCHED_CHANNEL_GAP = f"""
WITH means AS (
    SELECT product_no, country_cd, res_dt, {CHANNEL_EXPR} AS channel, avg(price) AS price
    FROM market_prices WHERE price > 0 AND market_nm IS NOT NULL GROUP BY ALL
)
SELECT product_no, count(*) AS pair_count, count(DISTINCT country_cd) AS region_count,
       count(*) FILTER (round(s.price, 6) < round(t.price, 6)) AS supermarket_wins,
       count(*) FILTER (round(s.price, 6) > round(t.price, 6)) AS traditional_wins,
       geomean(s.price / t.price) AS price_ratio
FROM means s JOIN means t USING (product_no, country_cd, res_dt)
WHERE s.channel = '유통' AND t.channel = '전통' GROUP BY product_no
"""

REGION_STATS = f"""
SELECT country_nm, item_nm, kind_nm, {_ROLLUP_AGGREGATES} FROM ({MART_REGION_DAILY}) GROUP BY ALL
"""

BARGAIN_REGION_PRICES = f"""
SELECT cheaper_channel, ranking, b.item_nm, b.kind_nm, country_nm,
       {round_to_won("avg_price")} AS avg_price, {round_to_won("min_price")} AS min_price,
       {round_to_won("max_price")} AS max_price
FROM ({CHEAPEST_BY_CHANNEL}) b
JOIN ({REGION_STATS}) r ON b.item_nm = r.item_nm AND b.kind_nm IS NOT DISTINCT FROM r.kind_nm
"""

REGION_COMPARISON = f"""
SELECT item_nm, kind_nm,
       avg(avg_price) FILTER (country_nm = '가온벌') AS gaonbeol_avg_price,
       avg(avg_price) FILTER (country_nm = '누리포') AS nuripo_avg_price,
       avg(avg_price) FILTER (country_nm = '다솔내') AS dasolnae_avg_price,
       avg(avg_price) FILTER (country_nm = '라온재') AS raonjae_avg_price,
       avg(avg_price) FILTER (country_nm = '마루울') AS maruul_avg_price
FROM ({MART_REGION_DAILY}) WHERE item_nm IS NOT NULL
GROUP BY item_nm, kind_nm HAVING count(DISTINCT country_nm) >= 2
"""

REGION_PRICE_MAP = f"""
WITH prices AS (
    SELECT item_nm, kind_nm, country_nm, {round_to_won("avg_price")} AS price,
           min(price) OVER product AS low, max(price) OVER product AS high,
           if(high = low, 0, (price - low) / (high - low)) AS x
    FROM ({REGION_STATS}) WHERE item_nm IS NOT NULL
    WINDOW product AS (PARTITION BY item_nm, kind_nm)
)
SELECT DISTINCT item_nm, kind_nm, country_nm, latitude, longitude, price AS avg_price,
       CASE WHEN x < 0.33 THEN 'green' WHEN x < 0.67 THEN 'orange' ELSE 'red' END AS band,
       if(high > 0, 12 + 15 * price / high, 12) AS radius
FROM prices JOIN region_coords USING (country_nm)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

REGION_LIST = f"""
SELECT DISTINCT dense_rank() OVER (ORDER BY country_nm)::INT AS position, country_nm
FROM ({MART_TOP_PRICE_DROPS})
"""

REGION_MOVERS = f"""
WITH drops AS ({MART_TOP_PRICE_DROPS}), rises AS ({MART_TOP_PRICE_RISES})
SELECT direction, country_cd, ranking, item_nm, kind_nm, product_cls_unit, base_dt, base_pr,
       prev_1d_dt, prev_1d_pr, prev_1d_dir_pct
FROM (SELECT 'drop' AS direction, * FROM drops UNION ALL SELECT 'rise', * FROM rises)
WHERE country_nm = (SELECT min(country_nm) FROM drops)
"""

SEASONAL_BARGAINS = f"""
SELECT product_no, count(DISTINCT country_cd) AS region_count, avg(base_pr) AS avg_price,
       min(base_pr) AS min_price, first(country_cd ORDER BY base_pr, country_cd)
       AS cheapest_country_cd,
       sum(base_pr) FILTER (prev_1y_pr > 0) / sum(prev_1y_pr) FILTER (prev_1y_pr > 0) AS year_ratio
FROM {SNAPSHOT} p
WHERE base_pr > 0 AND country_cd IS NOT NULL AND EXISTS (
    FROM product_seasons s
    WHERE s.product_no = p.product_no AND s.month = present_month AND season IS NOT NULL)
GROUP BY product_no
"""

_LATEST_ECO_QUOTES = f"(FROM {ECO_QUOTES} QUALIFY res_dt = max(res_dt) OVER ())"

LATEST_ECO_STATS = f"""
SELECT res_dt, item_cd, item_nm, market_category, count(*) AS record_count, {PRICE_AGGREGATES}
FROM {_LATEST_ECO_QUOTES} GROUP BY res_dt, item_cd, item_nm, market_category, year, month
"""

ECO_SUMMARY = f"""
SELECT max(res_dt) AS res_dt, count(*) AS row_count, count(DISTINCT item_nm) AS item_count,
       avg(avg_price) AS avg_price
FROM ({LATEST_ECO_STATS})
"""

_OUTLET_PRICES = f"""(
SELECT res_dt, item_cd, item_nm, market_category, avg(price) AS price FROM {_LATEST_ECO_QUOTES}
WHERE item_cd IS NOT NULL AND item_nm IS NOT NULL AND market_category IS NOT NULL GROUP BY ALL
)"""

ECO_PRICE_PIVOT = f"""
SELECT res_dt, item_cd, item_nm,
       max(price) FILTER (market_category = '대형점') AS superstore_price,
       max(price) FILTER (market_category = '조합') AS coop_price,
       max(price) FILTER (market_category = '전문매장') AS specialty_price,
       max(price) FILTER (market_category = '온라인') AS online_price,
       round(max(price) - min(price), 6) AS price_spread
FROM {_OUTLET_PRICES} GROUP BY ALL
"""

ECO_WIDEST_SPREADS = f"""
SELECT row_number() OVER (ORDER BY price_spread DESC, item_cd, item_nm)::INT AS ranking, * FROM (
    SELECT res_dt, item_cd, item_nm, round(max(price) - min(price), 6) AS price_spread,
           count(*) AS category_count
    FROM {_OUTLET_PRICES} GROUP BY ALL
) QUALIFY ranking <= 5
"""

ECO_OUTLET_LADDER = f"""
SELECT ranking, item_cd, item_nm, price_spread,
       row_number() OVER (PARTITION BY ranking ORDER BY round(price, 6), market_category)::INT
       AS position, market_category, round(price, 6) AS avg_price
FROM ({ECO_WIDEST_SPREADS}) JOIN {_OUTLET_PRICES} USING (item_cd, item_nm)
"""

ECO_PRICE_PREMIUM = """
SELECT res_dt, item_cd, kind_cd, product_cls_unit, eco_price, regular_price, eco_records,
       regular_records, eco_price / regular_price AS premium_ratio
FROM (
    SELECT res_dt, item_cd, kind_cd, product_cls_unit, avg(price) AS eco_price,
           count(*) AS eco_records
    FROM eco_prices WHERE price > 0 GROUP BY ALL
) NATURAL JOIN (
    SELECT res_dt, item_cd, kind_cd, product_cls_unit, avg(price) AS regular_price,
           count(*) AS regular_records
    FROM market_prices WHERE price > 0 GROUP BY ALL
)
"""

_REPORT_FILTER = "res_dt = DATE '2026-01-06' AND category_nm = '푸성귀류'"

REPORTS_FROM_MARTS = f"""
SELECT report, country_nm, item_nm, kind_nm, ranking, base_pr AS price, prev_1d_pr AS other_price,
       NULL::BIGINT AS record_count
FROM (
    SELECT 'drops' AS report, * FROM ({MART_TOP_PRICE_DROPS})
    UNION ALL SELECT 'rises', * FROM ({MART_TOP_PRICE_RISES})
) WHERE country_nm = '가온벌'
UNION ALL
SELECT 'regions', country_nm, item_nm, kind_nm, NULL, avg(avg_price), NULL,
       sum(record_count)::BIGINT
FROM ({MART_REGION_DAILY}) WHERE {_REPORT_FILTER} GROUP BY ALL
UNION ALL
SELECT 'channels', NULL, item_nm, kind_nm, NULL, supermarket_price, traditional_price,
       supermarket_records + traditional_records
FROM ({_channel_gaps_sql(_REPORT_FILTER)})
"""
