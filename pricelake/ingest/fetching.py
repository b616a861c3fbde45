"""Execute planned requests on the executors with bounded retries and concurrency.

The library does not open connections itself. The caller supplies a transport configured with the
provider's endpoint and credentials.
"""

import datetime
import json
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Any, NamedTuple, Protocol, runtime_checkable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pricelake.domain import ECO_FEED
from pricelake.ingest.validation import validate_responses
from pricelake.operators.ranking import first_per_key
from pricelake.schemas import FETCH_OUTCOMES
from pricelake.sources.parquet import ParquetTable
from pricelake.sources.scratch import delete_scratch_folder, scratch_path

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OK = "ok"
SKIPPED = "skipped"
FAILED = "failed"

_REQUEST_KEY = ["run_date", "request_id"]

# Keep output batches small because a response body can be hundreds of kilobytes.
_OUTCOMES_PER_BATCH = 256


class Reply(NamedTuple):
    """A single provider response. `http_status` is None on timeout."""

    http_status: int | None
    body: str | None = None
    response_id: int | None = None
    fetched_at: datetime.datetime | None = None


# Called with a request row and the 1-based attempt number. May raise OSError on a timeout or
# connection failure, or return None to signal that no further attempts are possible.
Transport = Callable[[Mapping[str, Any], int], Reply | None]


@runtime_checkable
class TableTransport(Protocol):
    """A transport backed by a table of responses, which it first joins to the requests."""

    def bind(self, requests: DataFrame, max_tries: int) -> tuple[DataFrame, Transport]:
        """Return the requests joined to their response data, and a transport that serves it."""


Provider = Transport | TableTransport


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency and retry limits for provider calls. Retries use exponential backoff.

    `requests_per_task` limits how much is refetched after an executor is lost. With
    `refetch_rejected`, a rerun also retries requests that hit a client error or failed validation.
    """

    max_concurrent: int = 3
    max_tries: int = 4
    max_tries_by_feed: Mapping[str, int] = field(default_factory=lambda: {ECO_FEED: 3})
    first_wait_seconds: float = 1.0
    requests_per_task: int = 1000
    refetch_rejected: bool = False

    def tries_for(self, feed: str) -> int:
        return self.max_tries_by_feed.get(feed, self.max_tries)

    @property
    def most_tries(self) -> int:
        return max([self.max_tries, *self.max_tries_by_feed.values()])


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _is_json_object(body: str | None) -> bool:
    try:
        return isinstance(
            json.loads(body or "", parse_constant=_reject_json_constant), dict
        )
    except (ValueError, RecursionError):
        return False


def _classify_reply(reply: Reply) -> str:
    """Map a reply to an outcome. Client errors are non-retryable, except rate limiting (429)."""
    status = reply.http_status
    if status == HTTPStatus.OK and _is_json_object(reply.body):
        return OK
    if status in range(400, 500) and status != HTTPStatus.TOO_MANY_REQUESTS:
        return SKIPPED
    return FAILED


def _fetch_request(
    request: dict[str, Any], transport: Transport, policy: FetchPolicy
) -> dict[str, Any]:
    last_reply = Reply(None)
    outcome = FAILED
    attempts = 0
    while outcome == FAILED and attempts < policy.tries_for(request["feed"]):
        if attempts and policy.first_wait_seconds:
            time.sleep(policy.first_wait_seconds * 2 ** (attempts - 1))
        try:
            reply = transport(request, attempts + 1)
        except OSError:
            reply = Reply(None)
        if reply is None:
            break
        last_reply = reply
        outcome = _classify_reply(reply)
        attempts = attempts + 1
    return request | {
        "outcome": outcome,
        "attempts": attempts,
        "response_id": (
            request["request_id"]
            if last_reply.response_id is None
            else last_reply.response_id
        ),
        "http_status": last_reply.http_status,
        "fetched_at": last_reply.fetched_at or datetime.datetime.now(datetime.UTC),
        "body": last_reply.body if outcome == OK else None,
    }


def fetch_requests(
    requests: DataFrame, transport: Transport, policy: FetchPolicy
) -> DataFrame:
    """Return one fetch outcome per request. Each evaluation of the result calls the provider again.

    Tasks send requests sequentially, so the partition count limits concurrency.
    """
    outcome_schema = to_arrow_schema(FETCH_OUTCOMES)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _OUTCOMES_PER_BATCH):
                chunk = batch.slice(offset, _OUTCOMES_PER_BATCH).to_pylist()
                outcomes = [
                    _fetch_request(request, transport, policy) for request in chunk
                ]
                yield pa.RecordBatch.from_pylist(outcomes, outcome_schema)

    partitioned_requests = requests.repartition(policy.max_concurrent, "request_id")
    return partitioned_requests.mapInArrow(fetch_partition, FETCH_OUTCOMES)


def _filter_pending_requests(
    fetch_log: ParquetTable, requests: DataFrame, policy: FetchPolicy
) -> DataFrame:
    if not fetch_log.exists():
        return requests
    outcomes = fetch_log.read_partitions(
        requests.select("run_date").distinct().collect()
    )
    final_outcomes = outcomes.where(F.col("outcome") != FAILED)
    if policy.refetch_rejected:
        final_outcomes = validate_responses(final_outcomes).where("accepted")
    return requests.join(final_outcomes, _REQUEST_KEY, "left_anti")


def _iter_request_batches(
    requests: DataFrame, policy: FetchPolicy
) -> Iterator[DataFrame]:
    """Yield batches with about `requests_per_task` requests for each concurrent task."""
    spark = requests.sparkSession
    files_per_batch = policy.max_concurrent
    path = scratch_path(spark, "requests")
    reader = spark.read.schema(requests.schema)
    requests.write.option("maxRecordsPerFile", policy.requests_per_task).parquet(path)
    files = sorted(reader.parquet(path).inputFiles())
    for offset in range(0, len(files), files_per_batch):
        file_names = (
            file.rpartition("/")[2] for file in files[offset : offset + files_per_batch]
        )
        yield reader.parquet(*(f"{path}/{name}" for name in file_names))
    delete_scratch_folder(spark, path)


def fetch_and_store(
    fetch_log: ParquetTable,
    requests: DataFrame,
    transport: Provider,
    policy: FetchPolicy | None = None,
) -> None:
    """Execute requests with no final outcome in the fetch log, and append their outcomes to it.

    Outcomes are committed per batch, so an interruption loses at most one batch. Downstream steps
    read the log and never call the provider.
    """
    policy = policy or FetchPolicy()
    if isinstance(transport, TableTransport):
        requests, transport = transport.bind(requests, policy.most_tries)
    for batch in _iter_request_batches(
        _filter_pending_requests(fetch_log, requests, policy), policy
    ):
        fetch_log.append(fetch_requests(batch, transport, policy))


def get_current_outcomes(outcomes: DataFrame) -> DataFrame:
    """Deduplicate the fetch log, keeping each request's final outcome or its latest failure."""
    return first_per_key(
        outcomes, _REQUEST_KEY, [F.col("outcome") == FAILED, F.desc("fetched_at")]
    )
