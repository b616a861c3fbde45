"""Replay a recorded response log to check how a run handles the provider's responses."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.ingest.fetching import FetchPolicy, Reply, Transport, fetch_and_store
from pricelake.sources.parquet import ParquetTable

_REQUEST_COLUMNS = ("feed", "run_mode", "run_date", "request")


def build_recorded_requests(responses: DataFrame, max_tries: int) -> DataFrame:
    """Return one row per request, with its first `max_tries` recorded responses in `answers`.

    Later responses are dropped before the single shuffle shared by the window and aggregation.
    """
    attempt_window = Window.partitionBy("request_id").orderBy("attempt", "response_id")
    try_number = F.dense_rank().over(attempt_window)
    attempts = responses.withColumn("try_number", try_number).filter(
        F.col("try_number") <= max_tries
    )
    requests = attempts.groupBy("request_id").agg(
        F.min_by(F.struct(*_REQUEST_COLUMNS), "try_number").alias("first"),
        F.sort_array(F.collect_set(F.struct("try_number", *Reply._fields))).alias(
            "answers"
        ),
    )
    return requests.select("request_id", "first.*", "answers")


def _make_replay_transport() -> Transport:
    """Return a transport that replays a request's `answers`. The closure is pickled by value."""

    def replay_response(request, try_number):
        if try_number > len(request["answers"]):
            return None
        response = request["answers"][try_number - 1]
        return Reply(*(response[name] for name in Reply._fields))

    return replay_response


def build_replay_policy(spark: SparkSession) -> FetchPolicy:
    """Build a policy with all cores, large batches and no backoff; replays need no throttling."""
    parallelism = spark.sparkContext.defaultParallelism
    return FetchPolicy(
        max_concurrent=parallelism, first_wait_seconds=0, requests_per_task=200_000
    )


@dataclass(frozen=True)
class ReplayTransport:
    """A transport that joins planned requests to recorded responses on the `matched` columns.

    A request recorded twice is replayed twice. A request that was never recorded is not executed
    and gets no response.
    """

    responses: DataFrame
    matched: Sequence[str]

    def bind(self, requests: DataFrame, max_tries: int) -> tuple[DataFrame, Transport]:
        join_keys = [f"match_{index}" for index in range(len(self.matched))]
        planned_requests = requests.select(*_REQUEST_COLUMNS, *self._keyed(join_keys))
        responses = self.responses.select(
            "request_id", "attempt", *Reply._fields, *self._keyed(join_keys)
        )
        return (
            build_recorded_requests(
                responses.join(planned_requests, join_keys), max_tries
            ),
            _make_replay_transport(),
        )

    def recorded_values(self, fields: Sequence[str]) -> DataFrame | None:
        """Return the recorded values of these request fields, or None if any is not a join key."""
        columns = [f"request.{field}" for field in fields]
        return (
            self.responses.select(columns)
            if set(columns) <= set(self.matched)
            else None
        )

    def _keyed(self, join_keys: Sequence[str]) -> list[Column]:
        return [
            F.col(column).alias(key)
            for column, key in zip(self.matched, join_keys, strict=True)
        ]


def replay_fetches(
    fetch_log: ParquetTable, responses: DataFrame, policy: FetchPolicy | None = None
) -> None:
    """Replay every recorded request, using its recorded responses in place of the provider."""
    policy = policy or build_replay_policy(responses.sparkSession)
    fetch_and_store(
        fetch_log,
        build_recorded_requests(responses, policy.most_tries),
        _make_replay_transport(),
        policy,
    )
