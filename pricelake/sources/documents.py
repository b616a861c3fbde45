"""Shared interfaces and helpers for scanning raw document stores by feed and date."""

import datetime
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.domain import CATEGORY_FEED, MARKET_FEED
from pricelake.functions.documents import DOCUMENT, with_parsed_document
from pricelake.functions.object_keys import SEGMENTS, extract_key_code, extract_date_key
from pricelake.functions.text import null_to_blank
from pricelake.sources.parquet import read_table

Day = datetime.date | int
Days = Day | Iterable[Day] | None


class NoRawDayError(LookupError):
    """Raised when a job needs a feed's latest raw date but no data has landed for that feed."""

    def __init__(self, feed: str):
        super().__init__(f"Feed {feed} has no raw day; collect it before cleaning it")


class DocumentSource(Protocol):
    """A source of raw documents: a table, the raw store or a directory tree."""

    def scan(self, feed: str, days: Days = None) -> DataFrame:
        """Return the feed's `object_key`, `raw_dt` and `payload` for `days` (default: all)."""

    def latest_day(self, feed: str) -> int:
        """Return the feed's latest date key. Raises `NoRawDayError` if it has none."""


class DocumentSink(Protocol):
    """A destination for raw documents: the raw store or a directory tree."""

    def land(self, feed: str, documents: DataFrame) -> object:
        """Upsert each `payload` of the feed by `object_key`, leaving other documents unchanged."""


def day_range(start: datetime.date, end: datetime.date) -> list[datetime.date]:
    """Return every date from `start` to `end`, inclusive."""
    return [
        start + datetime.timedelta(offset) for offset in range((end - start).days + 1)
    ]


def day_numbers(days: Day | Iterable[Day]) -> list[int]:
    """Normalize one or more dates or date keys to sorted, distinct yyyyMMdd date keys."""
    values = [days] if isinstance(days, Day) else days
    return sorted(
        {day if isinstance(day, int) else int(f"{day:%Y%m%d}") for day in values}
    )


def filter_feed_documents(
    documents: DataFrame, feed: str, *extra_cols: str
) -> DataFrame:
    """Keep only the feed's valid documents, filtering out undated files and temporary copies."""
    suffix = ".json" if feed == MARKET_FEED else "data.json"
    valid_df = documents.filter(
        F.col("raw_dt").isNotNull() & F.col("object_key").endswith(suffix)
    )
    return valid_df.select("object_key", "raw_dt", "payload", *extra_cols)


def lineage_columns(documents: DataFrame) -> list[str]:
    """Return the lineage columns for parsed rows: object key, raw date and `version` if present."""
    return [
        name
        for name in ("object_key", "raw_dt", "version")
        if name in documents.columns
    ]


def add_path_columns(documents: DataFrame, feed: str) -> DataFrame:
    """Add the six code columns parsed from the object key, as strings with leading zeros intact.

    A missing path segment yields null, or an empty string for the category feed's three codes.
    """
    codes = {column: extract_key_code(column) for column in SEGMENTS}
    if feed == CATEGORY_FEED:
        for column in ("product_cls_cd", "country_cd", "category_cd"):
            codes[column] = null_to_blank(codes[column])
    return documents.withColumns(codes)


def scan_raw(source: DocumentSource, feed: str, days: Days = None) -> DataFrame:
    """Return the feed's documents that are valid JSON objects or arrays, with path columns."""
    parsed_df = with_parsed_document(source.scan(feed, days), "payload")
    valid_df = add_path_columns(
        parsed_df.filter(DOCUMENT.is_object() | DOCUMENT.is_list()), feed
    )
    return valid_df.select(
        "object_key", F.lit(feed).alias("feed"), *SEGMENTS, "payload"
    )


@dataclass(frozen=True)
class DocumentTable:
    """A document source backed by a DataFrame with `object_key` and `payload` columns."""

    rows: DataFrame

    def scan(self, feed: str, days: Days = None) -> DataFrame:
        documents = filter_feed_documents(self.of_feed(feed), feed)
        if days is None:
            return documents
        return documents.filter(F.col("raw_dt").isin(day_numbers(days)))

    def latest_day(self, feed: str) -> int:
        day = self.of_feed(feed).agg(F.max("raw_dt")).first()[0]
        if day is None:
            raise NoRawDayError(feed)
        return day

    def of_feed(self, feed: str) -> DataFrame:
        """Filter to the feed's key prefix and add `raw_dt`. The filter is pushed down to Parquet."""
        feed_df = self.rows.filter(F.col("object_key").startswith(f"raw/{feed}/"))
        return feed_df.withColumn("raw_dt", extract_date_key(feed))


def exported_documents(spark: SparkSession, data_dir: str) -> DocumentTable:
    """Read the raw documents table of an export."""
    return DocumentTable(read_table(spark, data_dir, "raw_documents"))
