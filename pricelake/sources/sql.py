"""DuckDB reference SQL that tests use to validate the export and catalog queries."""

_CLEANED_TABLES = ("market_prices", "region_prices", "category_prices", "eco_prices")

REGISTER_SILVER_TABLES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, year, month, dt, count(*) AS row_count "
    f"FROM {name} GROUP BY ALL"
    for name in _CLEANED_TABLES
)


def text_or_null(*columns: str) -> str:
    """Build a select list that converts empty strings to null, matching a CSV round trip."""
    return ", ".join(f"nullif({column}, '') AS {column}" for column in columns)


EXPORT_MARKET_PRICES_CSV = f"""
SELECT res_dt, {text_or_null("country_cd", "country_nm", "market_nm")}, product_no,
       {text_or_null("item_nm", "kind_cd", "kind_nm", "rank_cd", "product_cls_unit")}, price
FROM market_prices
"""

UNION_PRICE_FEEDS = f"""
SELECT source, dt, res_dt, country_cd, market_nm, product_no, category_cd, item_cd, kind_cd,
       rank_cd, coalesce(product_cls_unit, unit) AS product_cls_unit,
       coalesce(price, base_pr) AS price
FROM ({" UNION ALL BY NAME ".join(f"SELECT '{t}' AS source, * FROM {t}" for t in _CLEANED_TABLES)})
"""

_VERSIONS = "(FROM raw_documents UNION ALL BY NAME SELECT DISTINCT * FROM raw_versions)"

# The latest version of each key after all of raw_versions has been ingested.
CORRECTED_STORE = f"""(
FROM {_VERSIONS} QUALIFY row_number() OVER (
    PARTITION BY object_key ORDER BY version_id IS NULL, landed_at DESC, version_id DESC
) = 1
)"""

COMPACT_RAW_STORE = f"""
SELECT object_key, version_id, landed_at, strlen(payload) AS payload_bytes, n - 1 AS dropped_count,
       (bytes - payload_bytes)::BIGINT AS dropped_bytes
FROM {CORRECTED_STORE} JOIN (
    SELECT object_key, count(*) AS n, sum(strlen(payload)) AS bytes FROM {_VERSIONS} GROUP BY ALL
) USING (object_key)
"""
