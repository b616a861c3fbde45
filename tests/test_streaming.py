"""Streaming job tests covering late data, failures and batch replays. All input is synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pricelake.silver.market import shelf_quotes
from pricelake.streaming import marts, silver
from pricelake.streaming.batches import StreamJob, replay
from pricelake.streaming.ledger import DocumentLedger
from tests.builders import (
    row_multiset,
    category_key,
    day,
    dimensions,
    document,
    date_columns,
    items_body,
    market_element,
    market_key,
    region_element,
    region_key,
    response,
    shelf_price,
    table,
    values,
)

CATEGORY_DIMENSIONS = ("code_names", "region_names")
MARKET_DIMENSIONS = ("region_names", "product_dim")


@pytest.fixture
def deliver(spark, lake, tmp_path, monkeypatch):
    """Return a function that sends a micro-batch to a job and forces it to be processed twice.

    The first run fails after the batch is written but before its checkpoint is committed.
    """
    original_drain = StreamJob.drain

    def drain_with_failure(job, stream_df, apply_batch):
        def apply_then_fail(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise RuntimeError("stopped for the test")

        original_drain(job, stream_df, apply_then_fail)

    def run_with_replay(
        job, table_name: str, rows: list[dict], *dimension_names: str
    ) -> None:
        batch_df = table(spark, table_name, rows)
        input_dir = str(tmp_path / "inbox")
        batch_df.coalesce(1).write.mode("append").parquet(input_dir)
        job_args = [spark.readStream.schema(batch_df.schema).parquet(input_dir)]
        job_args += [dimensions(spark)[name] for name in dimension_names]
        with monkeypatch.context() as patched:
            patched.setattr(StreamJob, "drain", drain_with_failure)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                job(lake, *job_args)
        job(lake, *job_args)

    return run_with_replay


def list_partition_files(lake, dt: int) -> set[Path]:
    return set(Path(lake.root, "silver").glob(f"**/dt={dt}/*.parquet"))


def test_partial_category_day_preserves_existing_rows(lake, deliver):
    def send_batch(*documents: tuple[str, str, int]) -> None:
        rows = [
            document(category_key(d, c), items_body({"dpr1": p}))
            for d, c, p in documents
        ]
        rows.append(document(market_key("2026-01-05"), "["))
        deliver(
            silver.follow_category_documents,
            "raw_documents",
            rows,
            *CATEGORY_DIMENSIONS,
        )

    send_batch(("2026-01-05", "1", 1), ("2026-01-06", "1", 2))
    files_before = list_partition_files(lake, 20260106)
    send_batch(("2026-01-05", "2", 3))
    send_batch()
    assert row_multiset(lake.read("category_prices"), "base_pr") == Counter([1, 2, 3])
    assert list_partition_files(lake, 20260106) == files_before != set()


def test_cross_partition_prices_are_retained_until_source_document_is_replaced(
    lake, deliver
):
    def send_batch(date: str, minute: int, **prices: int) -> Counter:
        elements = [
            market_element(f"1/{day_key[1:]}", price)
            for day_key, price in prices.items()
        ]
        rows = [document(market_key(date), elements, minute)]
        deliver(
            silver.follow_market_documents, "raw_documents", rows, *MARKET_DIMENSIONS
        )
        return row_multiset(lake.read("market_prices"), "dt", "price")

    send_batch("2026-01-05", 0, d5=1, d6=2, d7=3)
    files_before = list_partition_files(lake, 20260105)
    assert send_batch("2026-01-06", 1, d6=4) == Counter(
        [(20260105, 1), (20260106, 2), (20260106, 4), (20260107, 3)]
    )
    assert list_partition_files(lake, 20260105) == files_before != set()
    assert send_batch("2026-01-05", 2, d5=5) == Counter([(20260105, 5), (20260106, 4)])


def test_latest_fetch_wins_regardless_of_arrival_order_and_can_clear_partition(
    lake, deliver
):
    def send_batch(response_id: int, **fields) -> list[float]:
        body = items_body([market_element("01/05", response_id, **fields)])
        rows = [response(response_id, "api-17", body)] * 2
        deliver(
            silver.follow_market_responses, "feed_responses", rows, *MARKET_DIMENSIONS
        )
        return values(lake.read("market_prices"), "price")

    assert send_batch(2) == [2]
    assert send_batch(1) == [2]
    assert send_batch(3, countyname="평균") == []


def test_snapshot_date_change_moves_rows_and_restores_earlier_snapshot(lake, deliver):
    def send_batch(raw_dt: int, country: str, date: str, price: int) -> list[tuple]:
        rows = [
            document(
                region_key(raw_dt, country), {"price": [region_element(date, price)]}
            )
        ]
        deliver(silver.follow_region_documents, "raw_documents", rows, "product_dim")
        return sorted(values(lake.read("region_prices"), "dt", "base_pr"))

    assert send_batch(20260109, "1", "2026-01-02", 1) == [(20260102, 1)]
    assert send_batch(20260109, "2", "2026-01-06", 2) == [(20260106, 1), (20260106, 2)]
    assert send_batch(20260106, "1", "2026-01-06", 3) == [(20260106, 1), (20260106, 2)]
    assert send_batch(20260109, "3", "2026-01-09", 4) == [
        (20260106, 3),
        *[(20260109, price) for price in (1, 2, 4)],
    ]


def test_markets_are_counted_once_across_batches(lake, deliver):
    for rows in (
        [shelf_price("2025-12-31", 100), shelf_price("2026-01-05", 7)],
        [
            shelf_price("2025-12-31", 100),
            shelf_price("2025-12-31", 400, market_nm="Harbour"),
        ],
        [shelf_price("2025-12-31", None)],
    ):
        deliver(marts.follow_channel_daily, "market_prices", rows)
    mart_df = lake.read("live_channel_daily").sort("res_dt")
    assert values(mart_df, "avg_price", "record_count", "market_count") == [
        (200, 3, 2),
        (7, 1, 1),
    ]


def test_latest_quotes_use_survey_date_not_arrival_order(lake, deliver):
    def send_batch(date: str, price: float) -> tuple:
        deliver(marts.follow_latest_quotes, "market_prices", [shelf_price(date, price)])
        (row,) = values(
            lake.read("latest_quotes"), "last_price", "prev_dt", "direction_tp"
        )
        return row

    assert send_batch("2026-01-06", 100) == (100, None, None)
    assert send_batch("2026-01-05", 90) == (100, day("2026-01-05"), "1")
    assert send_batch("2026-01-02", 500) == (100, day("2026-01-05"), "1")
    assert send_batch("2026-01-06", 80) == (80, day("2026-01-05"), "0")


def test_responses_are_deduplicated_and_grouped_by_utc_hour(lake, deliver, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    slow_response = response(5, "api-1", None, elapsed_ms=30)
    timeout_response = response(55, "api-1", None, http_status=None, attempt=2)
    deliver(
        marts.follow_feed_health,
        "feed_responses",
        [slow_response, response(3000, "api-1", None)],
    )
    deliver(
        marts.follow_feed_health, "feed_responses", [slow_response, timeout_response]
    )
    hourly_df = lake.read("feed_health").sort("hour_start")
    assert values(
        hourly_df, "call_count", "retry_count", "timeout_count", "avg_elapsed_ms"
    ) == [
        (2, 1, 1, 30),
        (1, 0, 0, None),
    ]


@pytest.mark.usefixtures("stocked")
def test_silver_refresh_processes_new_documents_incrementally(spark, lake):
    for minute, price in enumerate([1, 2]):
        documents = [
            document(market_key("2026-01-05"), [market_element("1/5", price)], minute),
            document(category_key("2026-01-05"), items_body({"dpr1": price}), minute),
        ]
        for feed in ("api-1", "api-17"):
            lake.raw.land(feed, table(spark, "raw_documents", documents))
        silver.refresh_silver(lake)
        assert values(lake.read("market_prices"), "price") == [price]
        assert values(lake.read("category_prices"), "base_pr") == [price]
    files_before = list_partition_files(lake, 20260105)
    silver.refresh_silver(lake)
    assert list_partition_files(lake, 20260105) == files_before


@pytest.mark.usefixtures("stocked")
def test_empty_documents_and_misdated_prices_preserve_imported_history(spark, lake):
    def land_and_refresh(minute: int, *elements: dict) -> list[float]:
        documents = [
            document(market_key("2026-01-05"), list(elements), minute),
            document(market_key("2025-12-01"), "[", minute),
            document(category_key("2025-12-01"), {"data": ["001"]}, minute),
        ]
        for feed in ("api-1", "api-17"):
            lake.raw.land(feed, table(spark, "raw_documents", documents))
        silver.refresh_silver(lake)
        assert values(lake.read("category_prices"), "base_pr") == [9]
        return sorted(
            values(spark.sql(f"SELECT price FROM {namespace}.market_prices"), "price")
        )

    history = {
        "market_prices": shelf_price("2025-12-01", 1),
        "category_prices": date_columns("2025-12-01") | {"base_pr": 9},
    }
    for name, row in history.items():
        lake.table(name).overwrite(table(spark, name, [row]))
    namespace = lake.register(names=[*history])
    assert land_and_refresh(
        0, market_element("1/5", 5), market_element("12/1", 2, yyyy="2025")
    ) == [1, 2, 5]
    assert land_and_refresh(1) == [1]


@pytest.mark.usefixtures("stocked")
def test_uncommitted_snapshot_is_cleared_when_its_date_changes(
    spark, lake, monkeypatch
):
    def land_snapshot(date: str, minute: int) -> None:
        rows = [
            document(region_key(20260109), {"price": [region_element(date, 1)]}, minute)
        ]
        lake.raw.land("api-10", table(spark, "raw_documents", rows))

    def inject_failure(_):
        raise RuntimeError("stopped for the test")

    land_snapshot("2026-01-02", 0)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(DocumentLedger, "mark_written", inject_failure)
        silver.refresh_silver(lake)
    assert values(lake.read("region_prices"), "dt") == [20260102]
    land_snapshot("2026-01-09", 1)
    silver.refresh_silver(lake)
    assert values(lake.read("region_prices"), "dt") == [20260109]


def test_document_version_is_parsed_only_once(lake, deliver, monkeypatch):
    def send_batch(country: str, factor: int) -> list[float]:
        def parse_and_scale_prices(documents_df):
            return shelf_quotes(documents_df).withColumn(
                "price", F.col("price") * factor
            )

        monkeypatch.setattr(
            "pricelake.silver.market.shelf_quotes", parse_and_scale_prices
        )
        rows = [document(market_key("2026-01-05", country), [market_element("1/5", 1)])]
        deliver(
            silver.follow_market_documents,
            "raw_documents",
            rows * 2,
            *MARKET_DIMENSIONS,
        )
        return sorted(values(lake.read("market_prices"), "price"))

    assert send_batch("1", factor=2) == [2]
    assert send_batch("2", factor=3) == [2, 3]


def test_single_price_update_rewrites_one_latest_quotes_bucket(lake, deliver):
    initial_prices = [
        shelf_price("2026-01-05", 1, product_no=number) for number in range(200)
    ]
    deliver(marts.follow_latest_quotes, "market_prices", initial_prices)
    files_before = set(lake.read("latest_quotes").inputFiles())
    deliver(marts.follow_latest_quotes, "market_prices", [shelf_price("2026-01-06", 2)])
    assert (
        len(files_before) == 16
        and len(files_before - set(lake.read("latest_quotes").inputFiles())) == 1
    )
    assert row_multiset(lake.read("latest_quotes"), "last_price") == {1: 199, 2: 1}


def test_state_uses_two_directories_per_day_regardless_of_batch_count(spark, lake):
    job = StreamJob(lake, "adding")
    for batch_id in (0, 1, 1, 2, 3):
        batch_df = spark.range(1).selectExpr("CAST(NULL AS DATE) AS res_dt", "1L AS n")
        state_df = job.accumulate(
            batch_df,
            batch_id,
            lambda df: df.groupBy("res_dt").agg(F.sum("n").alias("n")),
            "res_dt",
        )
        assert values(state_df, "n") == [batch_id + 1]
    assert len({path.parent for path in Path(job.folder).rglob("*.parquet")}) == 2


def test_replay_emits_all_rows_across_multiple_batches(spark, lake):
    batches = []
    stream_df = replay(spark.range(0, 100, numPartitions=1), batches=4)
    StreamJob(lake, "counting").drain(
        stream_df, lambda df, _: batches.append(values(df, "id"))
    )
    assert len(batches) == 4 and sorted(sum(batches, [])) == list(range(100))
