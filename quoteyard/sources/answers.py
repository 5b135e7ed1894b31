"""Send a DataFrame of requests in micro-batches and persist every response as plain Parquet.

Spark may recompute a lazy result, which would resend its requests, so responses are always read
back from the log. Log rows are independent of each other, so an interrupted write needs no
rollback.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from quoteyard.filesystem import Folder, scratch_folder
from quoteyard.functions.times import timestamp_literal, utc_now
from quoteyard.operators.grouping import union_by_name
from quoteyard.operators.joins import null_safe_join
from quoteyard.sources.numbering import write_with_sequence_numbers
from quoteyard.sources.transport import Transport
from quoteyard.spec import TableSpec

CHUNK_SIZE = 2_000


@dataclass(frozen=True)
class ResponseLog:
    """The ``<spec.name>.parquet`` table in ``folder``, optionally scoped to partition ``within``.

    The log is partitioned by fetch and then by step, so a job lists and reads only its own
    responses, however large the log grows. The table key is a sequence number in request order.
    """

    spark: SparkSession
    folder: str
    spec: TableSpec
    within: str = ""

    def of_fetch(self, name: str) -> ResponseLog:
        """Return the log scoped to the fetch ``name``, which may be any string."""
        return replace(
            self, within=f"/fetch=x{hashlib.sha256(name.encode()).hexdigest()[:32]}"
        )

    def of_step(self, step: int) -> ResponseLog:
        """Return the log scoped to one step of this fetch."""
        return replace(self, within=f"{self.within}/step={step}")

    @property
    def is_blank(self) -> bool:
        return not Folder(self.spark, self._path).has("")

    @property
    def counter(self) -> Folder:
        return Folder(self.spark, f"{self.folder}/counters/{self.spec.name}")

    def read(self) -> DataFrame:
        if self.is_blank:
            return self.spec.empty(self.spark)
        return self.spark.read.schema(self.spec.ddl).parquet(
            self._path, recursiveFileLookup=True
        )

    def append(self, responses_df: DataFrame) -> None:
        """Append one file per partition of ``responses_df``, so each one is written atomically."""
        writer = responses_df.select(*self.spec.columns).write.option(
            "maxRecordsPerFile", 0
        )
        writer.parquet(self._path, mode="append")

    @property
    def _path(self) -> str:
        return f"{self.folder}/{self.spec.name}.parquet{self.within}"


def fetch_missing_responses(
    requests_df: DataFrame,
    transport: Transport,
    response_log: ResponseLog,
    key_columns: Sequence[str],
    chunk_size: int | None = CHUNK_SIZE,
) -> None:
    """Fetch and store a response for each distinct request key that is not yet in the log.

    Pending requests are staged in files of ``chunk_size`` rows and streamed one file per
    micro-batch. Each request is therefore read once, and an interruption loses at most one chunk
    of responses. Recorded responses are cheap to replay, so they need no ``chunk_size``.
    """
    spark = requests_df.sparkSession
    spec = response_log.spec
    empty_df = spec.empty(spark).drop("body", "html", "error_message")
    pending_df = union_by_name([empty_df, requests_df]).dropDuplicates(
        list(key_columns)
    )
    if not response_log.is_blank:
        pending_df = null_safe_join(
            pending_df,
            response_log.read().select(*key_columns),
            key_columns,
            "left_anti",
        )

    def fetch_batch(batch_df: DataFrame, _: int) -> None:
        response_log.append(
            transport.fetch(
                batch_df.withColumn("fetched_at", timestamp_literal(utc_now()))
            )
        )

    with scratch_folder(spark) as staging_dir:

        def stage_requests(df: DataFrame) -> None:
            df.write.option("maxRecordsPerFile", chunk_size or 0).parquet(
                f"{staging_dir}/requests"
            )

        if write_with_sequence_numbers(
            pending_df, spec.key[0], key_columns, response_log.counter, stage_requests
        ):
            reader = spark.readStream.options(
                **({"maxFilesPerTrigger": 1} if chunk_size else {})
            )
            stream_df = reader.schema(pending_df.schema).parquet(
                f"{staging_dir}/requests"
            )
            writer = stream_df.writeStream.foreachBatch(fetch_batch).trigger(
                availableNow=True
            )
            writer.start(
                checkpointLocation=f"{staging_dir}/progress"
            ).awaitTermination()
