"""Cleaning steps that parse raw feed strings into typed columns, for `DataFrame.transform`."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.domain import UNKNOWN_WEEKDAY, WEEKDAYS
from pricelake.functions.dates import (
    parse_month_day,
    month_from_date_key,
    year_from_date_key,
)
from pricelake.functions.numbers import lenient_price, strict_price, whole_won
from pricelake.functions.text import null_to_blank, pad_code, strip

_SATURDAY = 5


def normalize_prices(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse price strings leniently, allowing commas and whitespace anywhere."""
    return rows.withColumns({column: lenient_price(column) for column in columns})


def clean_prices(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse price strings strictly, allowing whitespace only around the number."""
    return rows.withColumns({column: strict_price(column) for column in columns})


def trim_text(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing whitespace, and replace nulls with empty strings."""
    return rows.withColumns(
        {column: null_to_blank(strip(column)) for column in columns}
    )


def normalize_codes(rows: DataFrame, pad: Iterable[str] = ()) -> DataFrame:
    """Cast every `_cd` column to string, and zero-pad those listed in `pad`."""
    string_cols = {
        name: F.col(name).cast("string")
        for name in rows.columns
        if name.endswith("_cd")
    }
    return rows.withColumns(
        string_cols | {name: pad_code(string_cols[name]) for name in pad}
    )


def split_product_name(rows: DataFrame, column: str) -> DataFrame:
    """Split "item/kind" at the first slash into `item_nm` and `kind_nm` (null without a slash)."""
    parts = F.split(column, "/", 2)
    return rows.withColumns({"item_nm": F.get(parts, 0), "kind_nm": F.get(parts, 1)})


def assemble_dates(rows: DataFrame, default_year: int = 2025) -> DataFrame:
    """Add `res_dt` from the market feed's `yyyy` and M/D `regday`."""
    year = F.coalesce("yyyy", F.lit(str(default_year)))
    return rows.withColumn("res_dt", parse_month_day(year, "regday"))


def add_calendar(rows: DataFrame, date_column: str = "res_dt") -> DataFrame:
    """Add the ISO week, weekday number, weekday name and weekend flag."""
    weekday = F.weekday(date_column)
    return rows.withColumns(
        {
            "week_of_year": F.weekofyear(date_column),
            "weekday_num": weekday,
            "weekday_nm": F.coalesce(
                F.get(F.lit(list(WEEKDAYS)), weekday), F.lit(UNKNOWN_WEEKDAY)
            ),
            "weekend_yn": F.coalesce(weekday >= _SATURDAY, F.lit(False)),
        }
    )


def file_under(rows: DataFrame, day_number: Column) -> DataFrame:
    """Add the partition columns `year`, `month` and `dt` from a date key."""
    dt = F.col("dt")
    return rows.withColumn("dt", day_number).withColumns(
        {"year": year_from_date_key(dt), "month": month_from_date_key(dt)}
    )


def round_measures(rows: DataFrame) -> DataFrame:
    """Round every floating-point column to whole won, matching how reports display prices."""
    float_cols = [name for name, dtype in rows.dtypes if dtype in ("float", "double")]
    return rows.withColumns({name: whole_won(name) for name in float_cols})
