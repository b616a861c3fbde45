"""DuckDB SQL expressions for text, numbers and dates, used by each package's `sql` module.

Those modules provide a reference implementation of each query that shares no code with the Spark
jobs. The tests compare the results of the two.
"""

_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

MAJOR_CITIES = "('가온벌', '누리포', '다솔내', '라온재', '마루울')"
CHANNEL_EXPR = "CASE WHEN suffix(market_nm, '-유통') THEN '유통' ELSE '전통' END"
PRODUCT_CODE_COLUMNS = "product_cls_cd, category_cd, item_cd, kind_cd, rank_cd"

CALENDAR_COLUMNS = """
    weekofyear(res_dt)::INT AS week_of_year,
    (isodow(res_dt) - 1)::INT AS weekday_num,
    coalesce(substr('월화수목금토일', isodow(res_dt), 1) || '요일', '알수없음') AS weekday_nm,
    coalesce(isodow(res_dt) > 5, false) AS weekend_yn
"""
PARTITION_COLUMNS = "(dt // 10000)::INT AS year, (dt // 100 % 100)::INT AS month, dt"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def zero_pad_code(code: str) -> str:
    return f"CASE WHEN length({code}) < 2 THEN lpad({code}, 2, '0') ELSE {code} END"


def number(text: str) -> str:
    value = f"TRY_CAST({text} AS DOUBLE)"
    matches_format = f"regexp_full_match({text}, '{_NUMBER_PATTERN}')"
    return f"CASE WHEN {matches_format} AND isfinite({value}) THEN {value} END"


def parse_price_strict(text: str) -> str:
    return number(strip(f"replace({text}, ',', '')"))


def parse_price_lenient(text: str) -> str:
    return number(f"regexp_replace({text}, '[,{_WHITESPACE_CHARS}]', '', 'g')")


def round_to_won(price: str) -> str:
    return f"round_even(round({price}, 6), 0)::BIGINT"


def parse_iso_date(text: str) -> str:
    matches_format = rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d')"
    return f"CASE WHEN {matches_format} THEN TRY_CAST({text} AS DATE) END"


def to_date_key(day: str) -> str:
    return f"strftime({day}, '%Y%m%d')::INT"


def extract_key_segment(name: str) -> str:
    """Build SQL that extracts the value of a named path segment from `object_key`."""
    return f"regexp_extract_all(object_key, '/{name}=([^/]*)/', 1)[1]"


def json_string(path: str) -> str:
    """Build SQL that extracts the string at `path` in JSON column `doc`; null for other types."""
    return f"CASE WHEN json_type(doc, '{path}') = 'VARCHAR' THEN doc ->> '{path}' END"


def json_elements(path: str, lone_object: bool = False) -> str:
    """Build SQL that extracts the elements of the array at `path` in JSON column `doc`."""
    object_case = (
        f"WHEN 'OBJECT' THEN [json_extract(doc, '{path}')]" if lone_object else ""
    )
    array_case = f"WHEN 'ARRAY' THEN json_extract(doc, '{path}[*]')"
    return f"CASE json_type(doc, '{path}') {array_case} {object_case} END"


def reverse_json_fields(json_expr: str) -> str:
    """Build SQL that reverses an object with duplicate keys so lookups return the last value."""
    keys = f"json_keys({json_expr})"
    values = f"json_extract({json_expr}, '$.*')"
    fields = f"[to_json(f[1]) || ':' || f[2] FOR f IN list_reverse(list_zip({keys}, {values}))]"
    reversed_json = f"('{{' || array_to_string({fields}, ',') || '}}')::JSON"
    return f"if(len({keys}) = list_unique({keys}), {json_expr}, {reversed_json})"
