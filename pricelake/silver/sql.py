"""DuckDB reference implementations of the silver queries, used as expected results in tests."""

from pricelake.functions.sql import (
    CALENDAR_COLUMNS,
    PRODUCT_CODE_COLUMNS,
    PARTITION_COLUMNS,
    to_date_key,
    parse_iso_date,
    json_elements,
    reverse_json_fields,
    parse_price_lenient,
    zero_pad_code,
    extract_key_segment,
    parse_price_strict,
    strip,
)

PADDED_PRODUCTS = f"""(
SELECT * REPLACE ({zero_pad_code("product_cls_cd")} AS product_cls_cd, {zero_pad_code("kind_cd")} AS kind_cd,
                  {zero_pad_code("rank_cd")} AS rank_cd)
FROM product_dim
)"""

PREPARE_PRODUCT_DIM = f"""
SELECT * FROM {PADDED_PRODUCTS}
UNION ALL BY NAME
SELECT 3021 AS product_no, '616' AS item_cd, '01' AS kind_cd, '21' AS rank_cd, '中' AS rank_nm
WHERE NOT EXISTS (FROM product_dim WHERE product_no = 3021)
"""


def _parsed_documents_sql(table: str, feed: str, suffix: str) -> str:
    raw_date = parse_iso_date(
        f"regexp_extract(object_key, '^raw/{feed}/dt=([^/]*)/', 1)"
    )
    return f"""(
    SELECT {raw_date} AS raw_day, TRY_CAST(payload AS JSON) AS doc,
           {extract_key_segment("product_cls")} AS product_cls_cd, {extract_key_segment("country")} AS country_cd,
           {extract_key_segment("category")} AS category_cd, {extract_key_segment("item")} AS item_cd,
           {extract_key_segment("kind")} AS kind_cd, {extract_key_segment("product_rank")} AS rank_cd
    FROM {table} WHERE raw_day IS NOT NULL AND suffix(object_key, '{suffix}')
    )"""


def _object_elements_sql(documents: str, elements: str) -> str:
    unnested = f"SELECT * EXCLUDE doc, unnest({elements}) AS e FROM {documents}"
    objects = f"FROM ({unnested}) WHERE json_type(e) = 'OBJECT'"
    return f"(SELECT * REPLACE ({reverse_json_fields('e')} AS e) {objects})"


def parsed_market_documents(table: str = "raw_documents") -> str:
    """Return SQL for the parsed market documents, with their raw date and code columns."""
    return _parsed_documents_sql(table, "api-17", ".json")


def market_elements(table: str = "raw_documents") -> str:
    """Return SQL that unnests the market documents into one row per JSON object `e`."""
    return _object_elements_sql(parsed_market_documents(table), json_elements("$"))


def market_prices_sql(table: str = "raw_documents", condition: str = "true") -> str:
    """Return SQL for the cleaned market prices of a document table, filtered by `condition`."""
    return rf"""
    WITH quotes AS (
        SELECT *, coalesce(e ->> 'yyyy', '2025') AS y, {strip("e ->> 'regday'")} AS md,
               CASE WHEN regexp_full_match(y, '\d{{4}}') AND regexp_full_match(md, '\d\d?/\d\d?')
                    THEN try_strptime(y || '/' || md, '%Y/%m/%d')::DATE END AS res_dt,
               {to_date_key("coalesce(res_dt, raw_day)")} AS dt
        FROM {market_elements(table)} WHERE coalesce(e ->> 'countyname', '') NOT IN ('평균', '평년')
    )
    SELECT res_dt, {CALENDAR_COLUMNS}, product_cls_cd, product_cls_nm, product_cls_unit, product_no,
           category_cd, category_nm, country_cd, coalesce(country_nm, '기타') AS country_nm,
           e ->> 'marketname' AS market_nm, item_nm, item_cd, kind_nm, kind_cd, rank_nm, rank_cd,
           {parse_price_lenient("e ->> 'price'")} AS price, {PARTITION_COLUMNS}
    FROM quotes LEFT JOIN region_names USING (country_cd)
    LEFT JOIN {PADDED_PRODUCTS} USING ({PRODUCT_CODE_COLUMNS}) WHERE {condition}
    """


def merged_market_prices_sql(table: str) -> str:
    """Return SQL for market prices after a load where date-mismatched rows overwrite nothing."""
    date_matched_sql = market_prices_sql(table, f"dt = {to_date_key('raw_day')}")
    return f"""(
    FROM market_prices WHERE dt NOT IN (SELECT dt FROM ({date_matched_sql}))
    UNION ALL BY NAME FROM ({market_prices_sql(table)})
    )"""


def category_prices_sql(table: str = "raw_documents") -> str:
    """Return SQL for the cleaned category prices of a document table."""

    def text_field(field: str) -> str:
        return strip(f"coalesce(e ->> '{field}', '')")

    def period_columns(index: int, label_col: str, price_col: str) -> str:
        amount = parse_price_strict(f"e ->> 'dpr{index}'")
        return f"{text_field(f'day{index}')} AS {label_col}, {amount} AS {price_col}"

    periods = ("base", "prev_1d", "prev_1w", "prev_2w", "prev_1m", "prev_1y")
    period_exprs = [
        period_columns(n, f"{period}_dt", f"{period}_pr")
        for n, period in enumerate(periods, 1)
    ]
    documents = _parsed_documents_sql(table, "api-1", "data.json")
    items = _object_elements_sql(
        documents, json_elements("$.data.item", lone_object=True)
    )
    return f"""
    WITH items AS (
        SELECT e, raw_day AS res_dt, {to_date_key("raw_day")} AS dt,
               coalesce(product_cls_cd, '') AS product_cls_cd,
               coalesce(category_cd, '') AS category_cd, coalesce(country_cd, '') AS country_cd
        FROM {items}
    )
    SELECT res_dt, {CALENDAR_COLUMNS}, product_cls_cd, coalesce(cls.code_nm, '미분류') AS product_cls_nm,
           category_cd, coalesce(cat.code_nm, '미분류') AS category_nm, country_cd,
           if(country_cd = 'all', '전국', coalesce(country_nm, '기타')) AS country_nm,
           {text_field("item_name")} AS item_nm, {text_field("item_code")} AS item_cd,
           {text_field("kind_name")} AS kind_nm, {text_field("kind_code")} AS kind_cd,
           {text_field("rank")} AS rank_nm, {text_field("rank_code")} AS rank_cd, {text_field("unit")} AS unit,
           {", ".join(period_exprs)}, {period_columns(7, "avg_tp", "avg_pr")}, {PARTITION_COLUMNS}
    FROM items LEFT JOIN region_names USING (country_cd)
    LEFT JOIN code_names cls ON cls.code_set = 'product_cls' AND cls.code = product_cls_cd
    LEFT JOIN code_names cat ON cat.code_set = 'category' AND cat.code = category_cd
    WHERE base_pr IS NOT NULL
    """


def eco_prices_sql(table: str = "eco_documents") -> str:
    """Return SQL for the cleaned eco-certified prices of a document table."""
    documents = _parsed_documents_sql(table, "api-13", "data.json")
    items = _object_elements_sql(
        documents, json_elements("$.data.item", lone_object=True)
    )
    return f"""
    SELECT product_cls_cd, coalesce(cls.code_nm, '미분류') AS product_cls_nm, category_cd,
           coalesce(cat.code_nm, '미분류') AS category_nm, item_cd, e ->> 'itemname' AS item_nm,
           kind_cd, e ->> 'kindname' AS kind_nm, e ->> 'unit' AS product_cls_unit, rank_cd,
           e ->> 'rankname' AS rank_nm, country_cd, e ->> 'marketname' AS market_nm,
           {parse_price_lenient("e ->> 'price'")} AS price, res_dt, {CALENDAR_COLUMNS}, {PARTITION_COLUMNS}
    FROM (SELECT *, raw_day AS res_dt, {to_date_key("raw_day")} AS dt FROM {items})
    LEFT JOIN code_names cls ON cls.code_set = 'product_cls' AND cls.code = product_cls_cd
    LEFT JOIN code_names cat ON cat.code_set = 'category' AND cat.code = category_cd
    """


def region_prices_sql(table: str = "raw_documents", every_day: bool = False) -> str:
    """Return SQL for the cleaned region snapshots of the latest raw date, or all if `every_day`."""

    def scalar_field(field: str) -> str:
        return f"if(json_type(e, '$.{field}') = 'ARRAY', e ->> '$.{field}[0]', e ->> '$.{field}')"

    def period_columns(index: int, period: str) -> str:
        amount = parse_price_lenient(scalar_field(f"dpr{index}"))
        return f"{scalar_field(f'day{index}')} AS {period}_dt, {amount} AS {period}_pr"

    return rf"""
    WITH dated AS (
        SELECT *, TRY_CAST(regexp_extract(object_key, '^raw/api-10/dt=(\d{{8}})/', 1) AS INT)
               AS raw_dt
        FROM {table} WHERE raw_dt IS NOT NULL
    ), documents AS (
        SELECT raw_dt, TRY_CAST(payload AS JSON) AS doc FROM dated
        WHERE ({every_day} OR raw_dt = (SELECT max(raw_dt) FROM dated))
          AND split_part(object_key, '/', 4) = 'product_cls=01' AND suffix(object_key, 'data.json')
    ), elements AS (
        SELECT *, {scalar_field("product_cls_code")} AS product_cls_cd,
               {scalar_field("category_code")} AS category_cd, {scalar_field("productName")} AS name,
               {parse_iso_date(scalar_field("lastest_day"))} AS res_dt, {scalar_field("productno")} AS digits,
               CASE WHEN regexp_full_match(trim(digits), '[+-]?\d+')
                    THEN TRY_CAST(digits AS BIGINT) END AS product_no,
               CASE WHEN category_cd IN ('100', '200', '300', '400', '600') THEN 'main'
                    WHEN category_cd = '500' THEN 'livestock'
                    WHEN category_cd = '800' THEN 'grocery' END AS branch
        FROM {_object_elements_sql("documents", json_elements("$.price"))}
    ), filed AS (
        SELECT *, max(res_dt) OVER (PARTITION BY raw_dt, branch) AS newest,
               coalesce({to_date_key("newest")}, raw_dt) AS dt
        FROM elements WHERE product_cls_cd = '01' AND branch IS NOT NULL
    ), listed AS (
        SELECT 'main' AS branch, product_no, item_cd, kind_cd FROM ({PREPARE_PRODUCT_DIM})
    )
    SELECT branch, product_no, product_cls_cd, {scalar_field("product_cls_name")} AS product_cls_nm,
           {scalar_field("unit")} AS product_cls_unit, category_cd,
           {scalar_field("category_name")} AS category_nm,
           item_cd, string_split(name, '/')[1] AS item_nm, kind_cd,
           CASE WHEN contains(name, '/') THEN substr(name, strpos(name, '/') + 1) END AS kind_nm,
           {period_columns(1, "base")}, {period_columns(2, "prev_1d")}, {scalar_field("direction")} AS direction_tp,
           {scalar_field("value")} AS direction_pct, {period_columns(3, "prev_1m")}, {period_columns(4, "prev_1y")},
           {scalar_field("county_code")} AS country_cd, {scalar_field("county_name")} AS country_nm,
           res_dt, {CALENDAR_COLUMNS}, {PARTITION_COLUMNS}
    FROM filed LEFT JOIN listed USING (branch, product_no)
    QUALIFY raw_dt = max(raw_dt) OVER (PARTITION BY branch, dt)
    """


def overwrite_days_sql(target_table: str, source_query: str, key: str = "dt") -> str:
    """Return SQL for `target_table` after a dynamic partition overwrite from `source_query`."""
    return f"""(
    WITH incoming AS MATERIALIZED ({source_query})
    SELECT *, 'new' AS origin FROM incoming
    UNION ALL BY NAME SELECT *, 'stored' AS origin FROM {target_table} ANTI JOIN incoming USING ({key})
    )"""


SILVER_CATEGORY_PRICES = category_prices_sql()
SILVER_MARKET_PRICES = market_prices_sql()
SILVER_REGION_PRICES = region_prices_sql()
SILVER_ECO_PRICES = eco_prices_sql()

MERGE_MARKET_DAYS = f"""
SELECT dt, country_cd, origin, count(*) AS row_count, count(price) AS priced_count,
       sum(price) AS price_sum
FROM {overwrite_days_sql("market_prices", SILVER_MARKET_PRICES)} GROUP BY ALL
"""

RELOAD_CATEGORY_DAYS = f"""
SELECT dt, CASE WHEN origin = 'stored' THEN 'kept' WHEN n IS NULL THEN 'added' ELSE 'replaced' END
       AS status, coalesce(n, 0) AS rows_before, count(*) AS rows_after, sum(base_pr) AS base_pr_sum
FROM {overwrite_days_sql("category_prices", SILVER_CATEGORY_PRICES)}
LEFT JOIN (SELECT dt, count(*) AS n FROM category_prices GROUP BY dt) USING (dt)
GROUP BY ALL
"""
