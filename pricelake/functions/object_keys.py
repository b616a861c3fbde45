"""Raw document object keys: raw/FEED/dt=DAY/product_cls=../country=../[more codes/]data.json."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.domain import REGION_FEED
from pricelake.functions.dates import iso_date
from pricelake.functions.text import extract_first_match

# Maps each code column to its path segment name, in path order.
SEGMENTS = {
    "product_cls_cd": "product_cls",
    "country_cd": "country",
    "category_cd": "category",
    "item_cd": "item",
    "kind_cd": "kind",
    "rank_cd": "product_rank",
}


def build_key_suffix(**codes: Column) -> Column:
    """Build the part of an object key after the date segment, from codes named as in `SEGMENTS`.

    Segments with a null code are omitted.
    """
    segments = [
        F.concat(F.lit(f"{segment_name}="), codes[column])
        for column, segment_name in SEGMENTS.items()
        if column in codes
    ]
    return F.concat_ws("/", *segments, F.lit("data.json"))


def object_key(feed: str, day: Column, **codes: Column) -> Column:
    """Build an object key from a feed, a date string and codes named as in `SEGMENTS`."""
    return F.concat(
        F.lit(f"raw/{feed}/dt="), day, F.lit("/"), build_key_suffix(**codes)
    )


def extract_key_part(pattern: str) -> Column:
    """Extract the first capture group from `object_key`, or null if there is no match."""
    return extract_first_match("object_key", pattern, group=1)


def extract_key_code(column: str) -> Column:
    """Extract a code column's value from `object_key`, or null if its segment is missing."""
    return extract_key_part(f"/{SEGMENTS[column]}=([^/]*)/")


def extract_date_key(feed: str) -> Column:
    """Extract the date key from `object_key`, or null if it does not match the feed's format.

    The region feed uses eight digits; the other feeds require a valid YYYY-MM-DD date.
    """
    if feed == REGION_FEED:
        return extract_key_part("^raw/[^/]*/dt=([0-9]{8})/").cast("int")
    date = iso_date(extract_key_part("^raw/[^/]*/dt=([^/]*)/"))
    return F.replace(date.cast("string"), F.lit("-")).cast("int")
