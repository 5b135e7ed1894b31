"""Read input tables from a directory of Parquet files or directories named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteyard.filesystem import Folder
from quoteyard.operators.grouping import repartition_across_cores
from quoteyard.schemas import DIVIDEND_PAGES, FEED_RESPONSES, MESSAGES, PAGE_ARCHIVE
from quoteyard.spec import TableSpec

FILES_PER_BATCH = 1000

# Tables of raw documents, which are far more expensive to parse than their compressed size implies.
_DOCUMENT_TABLES = (FEED_RESPONSES, DIVIDEND_PAGES, PAGE_ARCHIVE, MESSAGES)
_BYTES_PER_SCAN_TASK = 32 * 1024 * 1024
# By default, the file source skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


class DataFolder:
    """Batch and streaming reader that applies each table's declared schema."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def has(self, spec: TableSpec) -> bool:
        return self._folder.has(f"{spec.name}.parquet")

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the whole table. Columns missing from its files are null."""
        df = self.spark.read.schema(spec.ddl).parquet(
            f"{self._folder.path}/{spec.name}.parquet"
        )
        return self._prepared(df, spec)

    def stream(
        self, spec: TableSpec, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream the table's files as they arrive, at most ``files_per_batch`` per micro-batch."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        # The file source accepts a single file only if the path is a glob pattern.
        df = reader.schema(spec.ddl).parquet(
            f"{self._folder.path}/{{{spec.name}.parquet}}"
        )
        return self._prepared(df, spec)

    def _prepared(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Drop undeclared partition columns and repartition document tables with too few splits."""
        df = df.selectExpr(*spec.columns)
        if spec not in _DOCUMENT_TABLES:
            return df
        min_bytes = self.spark.sparkContext.defaultParallelism * _BYTES_PER_SCAN_TASK
        return (
            df
            if self._folder.size_of(f"{spec.name}.parquet") >= min_bytes
            else repartition_across_cores(df)
        )
