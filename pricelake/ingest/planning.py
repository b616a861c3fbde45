"""Plan provider requests and the dates that each run must fetch and clean."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.domain import (
    BACKFILL,
    CATEGORY_FEED,
    ECO_FEED,
    MAJOR_CITIES,
    MARKET_FEED,
    REGION_FEED,
    SCHEDULED,
)
from pricelake.functions.dates import iso_date
from pricelake.functions.documents import DOCUMENT, with_parsed_document
from pricelake.operators.frames import cross_join_by_key, union_with_label
from pricelake.schemas import REQUEST_FIELDS

LEAF_CODES = ("category_cd", "item_cd", "kind_cd", "rank_cd")
PLAN_COLUMNS = ("run_date", "feed", "country_cd", *LEAF_CODES, "start_day", "end_day")

# Start and end of a scheduled request, in days before the run date. Market feed windows overlap
# to capture late-arriving prices; the region feed takes no date and returns its latest data.
FETCH_LAGS = {
    CATEGORY_FEED: (1, 1),
    REGION_FEED: (None, None),
    ECO_FEED: (0, 0),
    MARKET_FEED: (1, 0),
}

# Days to wait before cleaning a feed's raw data. Market prices are revised for over a week.
CLEAN_LAGS = {CATEGORY_FEED: 1, MARKET_FEED: 10}

_MONDAY = 0

# Region names to request from the category and market feeds; None selects all regions.
Cities = Iterable[str] | None


def explode_product_tree(
    product_tree: DataFrame, grades_field: str = "retail_codes"
) -> DataFrame:
    """Flatten the tree to one row per file, category, item, kind and grade in `grades_field`."""
    kinds_schema = f"map<string, struct<{grades_field}: array<string>>>"
    tree_schema = (
        f"map<string, struct<products: map<string, struct<varieties: {kinds_schema}>>>>"
    )
    return (
        with_parsed_document(product_tree, "payload")
        .select(
            "file_name",
            F.explode(DOCUMENT.read(tree_schema)).alias("category_cd", "category"),
        )
        .select("*", F.explode("category.products").alias("item_cd", "item"))
        .select("*", F.explode("item.varieties").alias("kind_cd", "kind"))
        .select("*", F.explode(f"kind.{grades_field}").alias("rank_cd"))
        .filter(F.col("rank_cd").isNotNull())
        .select("file_name", *LEAF_CODES)
    )


def get_distinct_products(
    product_tree: DataFrame, grades_field: str = "retail_codes"
) -> DataFrame:
    """Return the distinct products in the product tree."""
    return (
        explode_product_tree(product_tree, grades_field).select(*LEAF_CODES).distinct()
    )


def cross_join_cities(
    df: DataFrame,
    region_names: DataFrame,
    cities: Cities,
    filter_df: DataFrame | None = None,
) -> DataFrame:
    """Cross join `df` with each `country_cd` matching `cities`, or with all regions if None.

    If `filter_df` is given, return only the combinations present in it. Each side is joined to it
    separately, so the full Cartesian product is never computed.
    """
    if cities is not None:
        region_names = region_names.filter(F.col("country_nm").isin(sorted(cities)))
    regions = region_names.select("country_cd")
    if filter_df is None:
        return cross_join_by_key(df, regions)
    combinations = filter_df.select(*df.columns, "country_cd").distinct()
    return (
        combinations.join(df, df.columns)
        .join(regions, "country_cd")
        .select(combinations.columns)
    )


def build_request_targets(
    code_names: DataFrame,
    region_names: DataFrame,
    product_tree: DataFrame,
    cities: Cities = MAJOR_CITIES,
) -> DataFrame:
    """Build the code combinations that a run requests from each feed. Unused codes are null."""
    categories = code_names.filter(F.col("code_set") == "category")
    nationwide_targets = categories.select(
        F.col("code").alias("category_cd")
    ).distinct()
    city_targets = cross_join_cities(nationwide_targets, region_names, cities)
    targets = {
        CATEGORY_FEED: city_targets.unionByName(
            nationwide_targets, allowMissingColumns=True
        ),
        REGION_FEED: region_names.select("country_cd"),
        ECO_FEED: get_distinct_products(product_tree, "eco_codes"),
        MARKET_FEED: cross_join_cities(
            get_distinct_products(product_tree), region_names, cities
        ),
    }
    return union_with_label(targets, "feed")


def build_feed_schedule(runs: DataFrame) -> DataFrame:
    """Return the feeds due on each `run_date` with their date ranges. The eco feed runs weekly."""
    feed_windows = [
        F.struct(
            F.lit(feed).alias("feed"),
            F.date_sub("run_date", F.lit(start_lag).cast("int")).alias("start_day"),
            F.date_sub("run_date", F.lit(end_lag).cast("int")).alias("end_day"),
        )
        for feed, (start_lag, end_lag) in FETCH_LAGS.items()
    ]
    schedule = (
        runs.select("run_date")
        .distinct()
        .select("run_date", F.inline(F.array(*feed_windows)))
    )
    is_due = (F.col("feed") != ECO_FEED) | (F.weekday("run_date") == _MONDAY)
    return schedule.filter(is_due)


def get_backfill_ranges(runs: DataFrame) -> DataFrame:
    """Return the distinct, valid date ranges requested by backfill runs for each feed."""
    backfills = runs.filter(F.col("run_mode") == BACKFILL)
    ranges = backfills.select(
        "run_date", "feed", "request.start_day", "request.end_day"
    ).distinct()
    ranges = ranges.withColumns(
        {column: iso_date(column) for column in ("start_day", "end_day")}
    )
    return ranges.filter(F.col("start_day") <= F.col("end_day"))


def build_backfill_schedule(ranges: DataFrame) -> DataFrame:
    """Split backfill ranges into the date ranges that a single request can cover.

    The market feed accepts a full range, while the category feed accepts one day per request. The
    other two feeds only return their latest prices and cannot be backfilled.
    """
    market_schedule = ranges.filter(F.col("feed") == MARKET_FEED)
    category_schedule = (
        ranges.filter(F.col("feed") == CATEGORY_FEED)
        .withColumn("start_day", F.explode(F.sequence("start_day", "end_day")))
        .withColumn("end_day", F.col("start_day"))
    )
    return market_schedule.unionByName(category_schedule).distinct()


def build_request_grid(schedule: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each feed's targets to its schedule, producing one row per request.

    Targets can include every product and region combination, so they must not be shuffled.
    The schedule is broadcast instead, as its size is bounded by the number of dates.
    """
    return targets.join(F.broadcast(schedule), "feed").select(*PLAN_COLUMNS)


def grid_to_requests(grid: DataFrame, run_mode: str = SCHEDULED) -> DataFrame:
    """Convert a request grid to fetch requests, with IDs that are stable across reruns."""
    request = F.struct(
        *[F.col(name).cast("string").alias(name) for name in REQUEST_FIELDS]
    )
    requests = grid.select(
        "feed", F.lit(run_mode).alias("run_mode"), "run_date", request.alias("request")
    )
    return requests.withColumn(
        "request_id", F.xxhash64(F.to_json(F.struct(*requests.columns)))
    )


def compute_load_windows(runs: DataFrame) -> DataFrame:
    """Compute the dates each run must fetch and clean, so catch-up can run as a single job.

    `runs` must have `feed`, `run_mode`, `run_date` and `request`. A scheduled run looks back by its
    feed's lags, and a backfill both fetches and cleans every day in its range.
    """
    stage_lags = [
        (feed, "fetch", *lags) for feed, lags in FETCH_LAGS.items() if None not in lags
    ]
    stage_lags += [(feed, "clean", lag, lag) for feed, lag in CLEAN_LAGS.items()]
    mode = F.col("run_mode")
    start = iso_date("start_day")
    end = iso_date("end_day")

    def build_window(stage, first_day, last_day):
        return F.struct(
            F.lit(stage).alias("stage"),
            first_day.alias("first"),
            last_day.alias("last"),
        )

    scheduled_windows = [
        F.when(
            (mode == SCHEDULED) & (F.col("feed") == feed),
            build_window(
                stage,
                F.date_sub("run_date", start_lag),
                F.date_sub("run_date", end_lag),
            ),
        )
        for feed, stage, start_lag, end_lag in stage_lags
    ]
    backfill_windows = [
        F.when(mode == BACKFILL, build_window(stage, start, end))
        for stage in ("fetch", "clean")
    ]
    run_keys = ("feed", "run_mode", "run_date")
    return (
        runs.select(*run_keys, "request.start_day", "request.end_day")
        .distinct()
        .select(*run_keys, F.inline(F.array(*scheduled_windows, *backfill_windows)))
        .filter(F.col("first") <= F.col("last"))
        .select(
            *run_keys, "stage", F.explode(F.sequence("first", "last")).alias("load_day")
        )
        .distinct()
        .withColumns({"year": F.year("load_day"), "month": F.month("load_day")})
    )
