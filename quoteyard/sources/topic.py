"""A message topic backed by a single streaming query that writes to Spark's file sink.

A publisher stages its messages in an inbox directory and runs the query. The query's state
deduplicates messages, and the sink's commit log exposes only complete batches to readers.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteyard.filesystem import Folder
from quoteyard.functions.times import timestamp_literal
from quoteyard.operators.grouping import union_by_name
from quoteyard.schemas import MESSAGES
from quoteyard.sources.data_folder import FILES_PER_BATCH
from quoteyard.sources.numbering import write_with_sequence_numbers
from quoteyard.spec import Field, TableSpec

# A message is identified by its task and, if it was forwarded, by its source message.
_DEDUP_KEY = ["source_seq", "task_id"]
TOPIC_ENTRIES = TableSpec(
    "topic",
    (*MESSAGES.fields, Field("source_seq", "bigint"), Field("task_id")),
    MESSAGES.key,
)
# Starting a query that is already running would stop the active run, so lock per topic.
_TOPIC_LOCKS: defaultdict[str, Lock] = defaultdict(Lock)


class Topic:
    """A topic at ``path``. If two jobs publish concurrently, one may fail and can be retried."""

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.spark = spark
        self.name = name
        self._folder = Folder(spark, path)
        self._folder.make("entries")

    def read(self) -> DataFrame:
        """Read all entries, including the ``source_seq`` and ``task_id`` deduplication key."""
        return self.spark.read.schema(TOPIC_ENTRIES.ddl).parquet(
            f"{self._folder.path}/entries"
        )

    def stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream all messages from the start, at most ``files_per_batch`` files per micro-batch."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return reader.schema(MESSAGES.ddl).parquet(f"{self._folder.path}/entries")

    def publish(self, messages_df: DataFrame, now: datetime) -> None:
        """Append ``(task_id, header, message)`` rows, skipping those already published.

        Forwarded messages also have a ``source_seq`` and are sequenced in that order.
        """
        path = self._folder.path
        staging_dir = self._folder.new_draft()
        entries_df = union_by_name([TOPIC_ENTRIES.empty(self.spark), messages_df])
        entries_df = entries_df.withColumns(
            {"topic": F.lit(self.name), "published_at": timestamp_literal(now)}
        )

        def stage_messages(df: DataFrame) -> None:
            df = df.withColumn("message_id", F.format_string("%d-0", "seq"))
            df.write.parquet(f"{path}/{staging_dir}/messages")

        entries_df = entries_df.select(*TOPIC_ENTRIES.columns)
        with _TOPIC_LOCKS[path]:
            if write_with_sequence_numbers(
                entries_df, "seq", _DEDUP_KEY, self._folder, stage_messages
            ):
                with self._folder.handed_in(staging_dir, "inbox"):
                    self._pass_on()

    def _pass_on(self) -> None:
        path = self._folder.path
        reader = self.spark.readStream.schema(TOPIC_ENTRIES.ddl)
        inbox_df = reader.parquet(f"{path}/inbox", recursiveFileLookup=True)
        writer = inbox_df.dropDuplicates(_DEDUP_KEY).writeStream.trigger(
            availableNow=True
        )
        query = writer.start(
            f"{path}/entries", "parquet", checkpointLocation=f"{path}/progress"
        )
        query.awaitTermination()
