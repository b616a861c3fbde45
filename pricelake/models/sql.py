"""DuckDB reference query for item code linkage, used by the tests to verify results."""

LINK_ITEM_IDENTITIES = """
WITH RECURSIVE pairs AS (
    FROM (
        SELECT item_cd, item_nm FROM market_prices UNION SELECT item_cd, item_nm FROM region_prices
        UNION SELECT item_cd, item_nm FROM category_prices
        UNION SELECT item_cd, item_nm FROM eco_prices
    ) WHERE item_cd <> '' AND item_nm <> ''
), reached(item_cd, other_cd) AS (
    SELECT item_cd, item_cd FROM pairs
    UNION
    SELECT reached.item_cd, b.item_cd
    FROM reached JOIN pairs a ON a.item_cd = other_cd JOIN pairs b USING (item_nm)
)
SELECT item_cd, name_count, min(other_cd) AS group_cd, count(*) AS group_size
FROM reached NATURAL JOIN (SELECT item_cd, count(*) AS name_count FROM pairs GROUP BY item_cd)
GROUP BY ALL
"""
