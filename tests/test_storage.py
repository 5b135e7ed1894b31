"""Tests for stored tables, topics and the shared checkpoint directory."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from quoteyard.filesystem import Folder
from quoteyard.operators.reuse import (
    materialize_compacted,
    materialize,
    shuffles_freed_early,
    staged,
)
from quoteyard.schemas import HISTORY, SECURITIES
from quoteyard.session import ensure_checkpoint_dir
from quoteyard.sources.writes import append_new_rows
from quoteyard.spec import PartitionSpec, Field, TableSpec
from tests.support import frame, values

JANUARY = date(2024, 1, 9)
FEBRUARY = date(2024, 2, 9)
MARCH = date(2024, 3, 9)


def bars(*rows):
    return frame(HISTORY, rows).select(*HISTORY.data_columns)


def files(table, day):
    return table.read({day}).inputFiles()


def test_unseeded_table_starts_empty(target):
    table = target.table(SECURITIES)
    assert table.is_blank and table.read().count() == 0
    assert table.read().columns == SECURITIES.columns


def days(*dates):
    return frame("tradedate date", [{"tradedate": trade_date} for trade_date in dates])


def test_only_one_concurrent_publish_to_same_path_succeeds(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    drafts = [folder.new_draft() for _ in range(8)]
    for draft in drafts:
        folder.write_text(f"{draft}/author", draft)
    with ThreadPoolExecutor(len(drafts)) as pool:
        futures = {
            draft: pool.submit(folder.publish, draft, "log/1") for draft in drafts
        }
    rejected = {
        draft
        for draft, future in futures.items()
        if type(future.exception()) is FileExistsError
    }
    assert set(drafts) - rejected == {folder.read_text("log/1/author")}


def test_numbered_entries_are_counted(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    for count in range(20):
        assert folder.count_numbered("log") == count
        folder.make(f"log/{count + 1}")


def test_append_new_rows_skips_duplicates(target):
    fields = (Field("n", "bigint", required=True), Field("kind", required=True))
    spec = TableSpec("log", fields, ("n",), PartitionSpec("kind", "value"))
    table = target.table(spec)
    for batch_keys in ([1, 1, 5], [5, 3, 1, 9], []):
        append_new_rows(
            table, frame(spec, [{"n": n, "kind": "a/b=c %"} for n in batch_keys])
        )
    assert values(table.read({"a/b=c %"}), "n") == [1, 3, 5, 9]
    assert table.version == 2


def test_staged_data_is_written_to_checkpoint_dir_and_cleaned_up(spark):
    with staged(spark.range(3)) as df:
        staging_dir = Path(urlsplit(df.inputFiles()[0]).path).parent
        assert df.count() == 3 and staging_dir.parent == Path(
            urlsplit(ensure_checkpoint_dir(spark)).path
        )
    assert not staging_dir.exists() and staging_dir.parent.exists()


def test_shuffle_files_are_cleaned_up_after_checkpoint(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_large_shuffle_files():
        paths = [
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).glob("*/*.data")
        ]
        return {
            path
            for path in paths
            if spark._jvm.java.io.File(str(path)).length() > 2_000_000
        }

    files_before = list_large_shuffle_files()
    with shuffles_freed_early(spark):
        df = materialize(
            spark.range(0, 300_000, 1, 1).selectExpr("xxhash64(id)").repartition(2)
        )
    deadline = time.monotonic() + 10
    while list_large_shuffle_files() - files_before:
        assert time.monotonic() < deadline
    assert df.count() == 300_000


def test_checkpoint_partition_count_scales_with_data_size(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    hundred_byte_row_exprs = "id", "repeat('x', 60) AS text", "array(id, id) AS pair"
    df = spark.range(0, 100 * cores, 1, 4 * cores).selectExpr(*hundred_byte_row_exprs)
    assert materialize_compacted(df).rdd.getNumPartitions() == cores
    monkeypatch.setattr("quoteyard.operators.reuse.TASK_BYTES", 5000)
    compacted_df = materialize_compacted(df)
    assert compacted_df.rdd.getNumPartitions() == 2 * cores
    assert sorted(compacted_df.collect()) == df.collect()


@pytest.mark.parametrize(
    ("condition", "left"), [("false", 0), ("id < 0", 0), ("true", 3)]
)
def test_empty_tables_and_null_values_can_be_compacted(spark, condition, left):
    df = (
        spark.range(3)
        .filter(condition)
        .selectExpr("string(NULL) AS text", "array(NULL) AS list")
    )
    assert materialize_compacted(df).count() == left


def test_checkpoint_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
