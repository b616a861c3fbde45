"""DuckDB SQL reference implementations of the ingestion queries, used as expected test results."""

from pricelake.functions.sql import (
    MAJOR_CITIES,
    parse_iso_date,
    json_elements,
    json_string,
    strip,
)

_RESPONSES = """
SELECT *, TRY_CAST(body AS JSON) AS doc,
       coalesce(http_status = 200 AND json_type(doc) = 'OBJECT', false) AS answered
FROM (SELECT DISTINCT * FROM feed_responses)
"""
_DEDUP_LATEST_CLAUSE = (
    "QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY fetched_at DESC, response_id DESC)"
    " = 1"
)
_DATA_IS_OK = "(doc ->> '$.data.error_code') = '000'"
_ITEM_COUNT = f"coalesce(len({json_elements('$.data.item', lone_object=True)}), 0)::INT"


def _accepted_responses_sql(feed: str, condition: str) -> str:
    return f"(FROM ({_RESPONSES}) WHERE feed = '{feed}' AND answered AND {condition})"


def _echoed_param_sql(parameter: str) -> str:
    return json_string(f"$.condition[0].{parameter}")


def _folder(name: str, value: str) -> str:
    return f"coalesce('/{name}=' || nullif({value}, ''), '')"


def category_documents_sql(condition: str) -> str:
    """Return SQL for the raw documents built from category feed responses matching `condition`."""
    return f"""
    WITH echoed AS (
        SELECT *, {strip(_echoed_param_sql("p_regday"))} AS day,
               {strip(_echoed_param_sql("p_product_cls_code"))} AS cls,
               {strip(_echoed_param_sql("p_country_code"))} AS country,
               {strip(_echoed_param_sql("p_category_code"))} AS category
        FROM {_accepted_responses_sql("api-1", condition)}
    ), keyed AS (
        SELECT *, 'raw/api-1/dt=' || coalesce(day, '') || '/product_cls='
               || CASE WHEN json_exists(doc, '$.condition[0].p_product_cls_code')
                       THEN coalesce(cls, '') ELSE '01' END
               || '/country=' || coalesce(nullif(country, ''), 'all')
               || {_folder("category", "category")} || '/data.json' AS object_key
        FROM echoed
        WHERE run_mode <> 'backfill' AND json_type(doc, '$.condition[0]') = 'OBJECT'
          AND ({_DATA_IS_OK} OR json_array_length(doc, '$.data') > 0)
        UNION ALL
        SELECT *, 'raw/api-1/dt=' || day || '/product_cls=' || cls || '/country='
               || coalesce(nullif(country, ''), 'all') || '/category=' || category || '/data.json'
        FROM echoed
        WHERE run_mode = 'backfill' AND ({_DATA_IS_OK} OR (doc ->> '$.data[0]') = '001')
    )
    SELECT object_key, response_id, doc FROM keyed WHERE object_key IS NOT NULL {_DEDUP_LATEST_CLAUSE}
    """


def region_documents_sql(condition: str) -> str:
    """Return SQL for the raw documents built from region feed responses matching `condition`."""
    return f"""
    SELECT 'raw/api-10/dt=' || replace({json_string("$.condition[0][0]")}, '-', '')
           || '/product_cls=01' || {_folder("country", "request.country_cd")} || '/data.json'
           AS object_key, response_id,
           json_merge_patch(doc, json_object('_country_code', request.country_cd)) AS doc
    FROM {_accepted_responses_sql("api-10", condition)}
    WHERE json_array_length(doc, '$.price') > 0 AND object_key IS NOT NULL
    {_DEDUP_LATEST_CLAUSE}
    """


def market_documents_sql(condition: str) -> str:
    """Return SQL for the raw documents built from market feed responses matching `condition`."""
    return f"""
    WITH listed AS (
        SELECT *, {json_elements("$.data.item", lone_object=True)} AS items
        FROM {_accepted_responses_sql("api-17", condition)} WHERE {_DATA_IS_OK}
    ), elements AS (
        SELECT response_id, fetched_at, request, unnest(items) AS e,
               generate_subscripts(items, 1) AS place
        FROM listed
    ), arrays AS (
        SELECT 'raw/api-17/dt=' || (e ->> 'yyyy') || '-' || replace(e ->> 'regday', '/', '-')
               || '/product_cls=01' || {_folder("country", "request.country_cd")}
               || {_folder("category", "request.category_cd")}
               || {_folder("item", "request.item_cd")} || {_folder("kind", "request.kind_cd")}
               || {_folder("product_rank", "request.rank_cd")} || '/data.json' AS object_key,
               response_id, fetched_at, to_json(list(e ORDER BY place)) AS doc
        FROM elements WHERE (e ->> 'yyyy') <> '' AND (e ->> 'regday') <> '' GROUP BY ALL
    )
    SELECT object_key, response_id, doc FROM arrays {_DEDUP_LATEST_CLAUSE}
    """


def eco_responses(condition: str) -> str:
    """Return SQL for the eco feed responses matching `condition`, with their object keys."""
    return f"""
    SELECT *, 'raw/api-13/dt=' || {_echoed_param_sql("p_regday")} || '/product_cls=01/country=all/category='
           || {_echoed_param_sql("p_itemcategorycode")} || '/item=' || {_echoed_param_sql("p_itemcode")}
           || '/kind=' || {_echoed_param_sql("p_kindcode")}
           || '/product_rank=' || {_echoed_param_sql("p_productrankcode")} || '/data.json' AS object_key
    FROM {_accepted_responses_sql("api-13", condition)}
    """


def upsert_documents_sql(updates_sql: str) -> str:
    """Return SQL for `raw_documents` after upserting the rows of `updates_sql` by object key."""
    return f"""(
    SELECT object_key, coalesce(doc::VARCHAR, payload) AS payload
    FROM ({updates_sql}) FULL JOIN raw_documents USING (object_key)
    )"""


def product_leaves_sql(grades_field: str) -> str:
    """Return SQL that flattens the product tree to one row per grade code in `grades_field`."""
    return f"""
    SELECT file_name, c.key AS category_cd, i.key AS item_cd, k.key AS kind_cd,
           g.value ->> '$' AS rank_cd
    FROM (SELECT file_name, TRY_CAST(payload AS JSON) AS doc FROM product_tree),
         json_each(doc) c, json_each(c.value, '$.products') i, json_each(i.value, '$.varieties') k,
         json_each(k.value, '$.{grades_field}') g
    WHERE json_type(doc) = 'OBJECT' AND json_type(k.value, '$.{grades_field}') = 'ARRAY'
      AND rank_cd IS NOT NULL
    """


_CITIES = f"SELECT country_cd FROM region_names WHERE country_nm IN {MAJOR_CITIES}"
_CATEGORY_TARGETS = f"""
SELECT country_cd, code AS category_cd
FROM code_names, ({_CITIES} UNION ALL SELECT NULL) WHERE code_set = 'category'
"""
MARKET_TARGETS = f"SELECT DISTINCT * EXCLUDE file_name FROM ({_CITIES}), ({product_leaves_sql('retail_codes')})"
_PLAN_COLUMNS = "run_date, feed, country_cd, category_cd, item_cd, kind_cd, rank_cd, start_day, end_day"
_RANGES = f"""
SELECT DISTINCT feed, run_mode, run_date, {parse_iso_date("request.start_day")} AS start_day,
       {parse_iso_date("request.end_day")} AS end_day
FROM feed_responses WHERE run_mode = 'backfill' AND start_day <= end_day
"""
_RANGE_DAYS = f"""
SELECT feed, run_mode, run_date,
       unnest(generate_series(start_day, end_day, INTERVAL 1 DAY))::DATE AS load_day
FROM ({_RANGES})
"""

PLAN_FEED_REQUESTS = f"""
WITH runs AS (SELECT DISTINCT run_date FROM feed_responses)
SELECT DISTINCT {_PLAN_COLUMNS} FROM (
    SELECT *, 'api-1' AS feed, run_date - 1 AS start_day, run_date - 1 AS end_day
    FROM runs, ({_CATEGORY_TARGETS})
    UNION ALL BY NAME SELECT run_date, 'api-10' AS feed, country_cd FROM runs, region_names
    UNION ALL BY NAME SELECT *, 'api-17' AS feed, run_date - 1 AS start_day, run_date AS end_day
    FROM runs, ({MARKET_TARGETS})
    UNION ALL BY NAME SELECT *, 'api-13' AS feed, run_date AS start_day, run_date AS end_day
    FROM runs, ({product_leaves_sql("eco_codes")}) WHERE isodow(run_date) = 1
)
"""

PLAN_BACKFILL_REQUESTS = f"""
SELECT DISTINCT {_PLAN_COLUMNS} FROM (
    SELECT *, load_day AS start_day, load_day AS end_day
    FROM ({_RANGE_DAYS}), (SELECT country_cd FROM region_names UNION ALL SELECT NULL),
         (SELECT code AS category_cd FROM code_names WHERE code_set = 'category')
    WHERE feed = 'api-1'
    UNION ALL BY NAME
    SELECT * FROM ({_RANGES}), region_names, ({product_leaves_sql("retail_codes")}) WHERE feed = 'api-17'
)
"""

PLAN_LOAD_WINDOWS = f"""
SELECT *, year(load_day)::INT AS year, month(load_day)::INT AS month FROM (
    SELECT feed, run_mode, run_date, stage, run_date - back AS load_day
    FROM feed_responses JOIN (
        VALUES ('api-1', 'fetch', 1), ('api-1', 'clean', 1), ('api-17', 'fetch', 1),
               ('api-17', 'fetch', 0), ('api-17', 'clean', 10), ('api-13', 'fetch', 0)
    ) lags(feed, stage, back) USING (feed)
    WHERE run_mode = 'scheduled'
    UNION
    SELECT feed, run_mode, run_date, unnest(['fetch', 'clean']), load_day FROM ({_RANGE_DAYS})
)
"""

FLATTEN_PRODUCT_TREE = product_leaves_sql("retail_codes")

FETCH_WITH_RETRIES = f"""
WITH tries AS (
    SELECT * EXCLUDE feed, row_number() OVER in_order AS try, first(feed) OVER in_order AS feed,
           CASE WHEN answered THEN 'ok'
                WHEN http_status BETWEEN 400 AND 499 AND http_status <> 429 THEN 'skipped'
                ELSE 'failed' END AS outcome
    FROM ({_RESPONSES}) WINDOW in_order AS (PARTITION BY request_id ORDER BY attempt, response_id)
)
SELECT request_id, feed, outcome, try::INT AS attempts, response_id, http_status,
       CASE WHEN answered THEN body END AS body
FROM tries WHERE try <= CASE WHEN feed = 'api-13' THEN 3 ELSE 4 END
WINDOW of_request AS (PARTITION BY request_id)
QUALIFY try = coalesce(min(try) FILTER (outcome <> 'failed') OVER of_request,
                       max(try) OVER of_request)
"""

CLASSIFY_RESPONSES = f"""
SELECT response_id, feed,
       reason IN ('ok', 'no_data') OR (reason = 'other_list' AND run_mode <> 'backfill')
       AS accepted, reason
FROM (
    SELECT *, json_type(doc, '$.data') AS shape, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN NOT answered THEN 'bad_json'
        WHEN feed = 'api-1' THEN CASE
            WHEN coalesce(json_extract(doc, '$.data')::VARCHAR, 'null') IN ('null', '[]', '{{}}')
                THEN 'missing_data'
            WHEN shape = 'OBJECT' THEN if({_DATA_IS_OK}, 'ok', 'provider_error')
            WHEN shape = 'ARRAY' THEN if((doc ->> '$.data[0]') = '001', 'no_data', 'other_list')
            ELSE 'bad_type' END
        WHEN feed = 'api-10' THEN if(json_array_length(doc, '$.price') > 0, 'ok', 'missing_data')
        WHEN feed = 'api-17' THEN if({_DATA_IS_OK}, 'ok', 'provider_error')
        ELSE 'ok' END AS reason
    FROM ({_RESPONSES})
)
"""

COLLECT_CATEGORY_FEED = f"""
SELECT object_key, response_id, {_ITEM_COUNT} AS item_count
FROM ({category_documents_sql("run_mode = 'scheduled'")})
"""

BACKFILL_CATEGORY_FEED = f"""
SELECT object_key, response_id, {_ITEM_COUNT} AS item_count,
       object_key IN (SELECT object_key FROM raw_documents) AS replaced
FROM ({category_documents_sql("run_mode = 'backfill'")})
"""

COLLECT_REGION_FEED = f"""
SELECT object_key, response_id, doc ->> '_country_code' AS country_cd,
       json_array_length(doc, '$.price')::INT AS item_count
FROM ({region_documents_sql("true")})
"""

COLLECT_MARKET_FEED = f"""
SELECT object_key, e.key::INT AS position, response_id, e.value ->> 'countyname' AS countyname,
       e.value ->> 'marketname' AS marketname, e.value ->> 'price' AS price_text
FROM ({market_documents_sql("run_mode = 'scheduled'")}), json_each(doc) e
"""

BACKFILL_MARKET_FEED = f"""
SELECT object_key,
       CASE WHEN doc IS NULL THEN 'kept' WHEN payload IS NULL THEN 'new' ELSE 'replaced' END
       AS status, response_id, json_array_length(doc)::INT AS element_count
FROM raw_documents FULL JOIN ({market_documents_sql("run_mode = 'backfill'")}) USING (object_key)
WHERE prefix(object_key, 'raw/api-17/')
"""

COLLECT_ECO_FEED = f"""
SELECT run_date, count(*) FILTER (fate = 'new') AS new_count,
       count(*) FILTER (fate = 'overwrite') AS overwrite_count,
       count(*) FILTER (fate = 'rejected') AS rejected_count
FROM (
    SELECT run_date, CASE
        WHEN object_key IS NULL THEN 'rejected'
        WHEN object_key IN (SELECT object_key FROM raw_documents) THEN 'overwrite'
        WHEN row_number() OVER of_key > 1 THEN 'overwrite'
        ELSE 'new' END AS fate
    FROM ({eco_responses("true")})
    WINDOW of_key AS (PARTITION BY object_key ORDER BY run_date, fetched_at, response_id)
) GROUP BY run_date
"""
