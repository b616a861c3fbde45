"""Date expressions. Tables are partitioned by date key, an integer in yyyymmdd format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.functions.text import extract_first_match, strip


def iso_date(text: Column | str) -> Column:
    """Parse a date in strict YYYY-MM-DD format, returning null if invalid."""
    return extract_first_match(text, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z").try_cast("date")


def parse_month_day(year: Column | str, month_day: Column | str) -> Column:
    """Parse a date from a four-digit year and optionally padded M/D, returning null if invalid."""
    text = F.concat(year, F.lit("-"), strip(month_day))
    matched_text = extract_first_match(text, r"^[0-9]{4}-[0-9]{1,2}/[0-9]{1,2}\z")
    return F.replace(matched_text, F.lit("/"), F.lit("-")).try_cast("date")


def to_date_key(day: Column | str) -> Column:
    """Convert a date to a yyyymmdd date key."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def year_from_date_key(date_key: Column) -> Column:
    """Extract the year from a date key."""
    return (date_key / 10000).cast("int")


def month_from_date_key(date_key: Column) -> Column:
    """Extract the month from a date key."""
    return (date_key / 100).cast("int") % 100


def from_date_key(date_key: Column) -> Column:
    """Convert a date key to a date. The key must represent a valid calendar date."""
    return F.make_date(
        year_from_date_key(date_key), month_from_date_key(date_key), date_key % 100
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(day, F.weekday(day))
