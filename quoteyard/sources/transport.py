"""Fetch responses for a DataFrame of requests, over HTTP or from recorded responses."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteyard.functions.urls import query_string
from quoteyard.operators.joins import broadcast_if_small, compute_salt
from quoteyard.sources.http import HttpGetter, answer_requests, answer_waves

NO_RECORDING_ERROR = "no recording"


class Transport(Protocol):
    """Interface for fetching the responses to a DataFrame of requests."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Add ``body`` and ``error_message`` to rows that have a ``url`` and a map of ``params``.

        A failed request gets an error message and does not affect the other requests.
        """


@runtime_checkable
class MultiBatchTransport(Transport, Protocol):
    """A transport that accepts multiple request batches (waves) of a crawl in one call."""

    def fetch_waves(self, requests: DataFrame) -> DataFrame:
        """Fetch the pages of a ``block_name`` in batches, indexed from 0 per run by ``turn``.

        A ``run_id`` stops after its first batch with a failed or empty page. A run may also return
        early after any complete batch; the caller then resubmits the remaining requests if needed.
        """


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests from the executors, at most ``connections`` at a time across the cluster.

    Each task reuses its connections. Pass ``get`` to override the built-in client, for example with
    one that renders pages in a browser. A crawl task starts no new batch after ``store_every``
    seconds, so responses from a slow feed are persisted incrementally.
    """

    connections: int = 4
    timeout: float = 30.0
    get: HttpGetter | None = None
    store_every: float = 10.0

    def fetch(self, requests: DataFrame) -> DataFrame:
        num_tasks = self._tasks(requests)
        return self._send(requests.repartition(num_tasks), num_tasks, answer_requests)

    def fetch_waves(self, requests: DataFrame) -> DataFrame:
        """Partition by ``run_id`` so that a single task sends each crawl's batches sequentially."""
        num_tasks = max(
            1, min(self._tasks(requests), requests.select("run_id").distinct().count())
        )
        sorted_df = requests.repartitionByRange(
            num_tasks, "run_id"
        ).sortWithinPartitions("turn")
        return self._send(
            sorted_df, num_tasks, partial(answer_waves, seconds=self.store_every)
        )

    def _tasks(self, requests: DataFrame) -> int:
        return min(
            self.connections, requests.sparkSession.sparkContext.defaultParallelism
        )

    def _send(
        self, requests: DataFrame, num_tasks: int, fetch_fn: Callable
    ) -> DataFrame:
        threads = self.connections // num_tasks
        fetch_partition = partial(
            fetch_fn, get=self.get, threads=threads, timeout=self.timeout
        )
        schema = (
            StructType([*requests.schema])
            .add("body", "string")
            .add("error_message", "string")
        )
        return requests.mapInArrow(fetch_partition, schema)


@dataclass(frozen=True)
class RecordedTransport:
    """Replays the latest ``(url, params, response_id, body, error_message)`` row per request."""

    recordings: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Select recordings before joining bodies, salting identical requests to avoid skew."""
        request_key = ["url", "_query"]
        salted_key = ["url", "_query", "_salt"]
        query = query_string(F.col("params")).alias("_query")
        recorded = self.recordings.withColumnRenamed("response_id", "_recording")
        latest = recorded.groupBy("url", query).agg(
            F.max("_recording").alias("_recording")
        )
        salt = compute_salt(
            *[name for name, dtype in requests.dtypes if "map<" not in dtype]
        )
        salted = requests.select("*", query, salt.alias("_salt"))
        matched = broadcast_if_small(
            salted.select(*salted_key).distinct().join(latest, request_key)
        )
        responses = recorded.select("_recording", "body", "error_message").join(
            matched, "_recording"
        )
        error = F.when(F.col("_recording").isNull(), NO_RECORDING_ERROR).otherwise(
            F.col("error_message")
        )
        joined = salted.join(responses.dropDuplicates(salted_key), salted_key, "left")
        return joined.select(*requests.columns, "body", error.alias("error_message"))
