"""Shared test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteyard.schemas import LOG_TABLES, STORED_TABLES
from quoteyard.spec import TableSpec

Rows = Iterable[Mapping[str, object]]


class Stopped(Exception):
    """Raised to simulate a killed job."""


def make_arrow_table(spec: TableSpec | str, rows: Rows) -> pa.Table:
    """Build an Arrow table from dicts using a table spec or DDL schema. Omitted columns are null."""
    schema = StructType.fromDDL(spec.ddl if isinstance(spec, TableSpec) else spec)
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spec: TableSpec | str, rows: Rows) -> DataFrame:
    schema = StructType.fromDDL(spec.ddl if isinstance(spec, TableSpec) else spec)
    return SparkSession.active().createDataFrame(make_arrow_table(spec, rows), schema)


def append_parquet_file(data_dir: Path, spec: TableSpec, rows: Rows) -> None:
    """Append the rows to a table in ``data_dir`` as a new Parquet file."""
    table_dir = data_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    pq.write_table(
        make_arrow_table(spec, rows).select(spec.public_columns), table_dir / file_name
    )


def read_rows(data_dir: Path | str, spec: TableSpec) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{spec.name}.parquet").to_pylist()


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for spec in (*STORED_TABLES, *LOG_TABLES):
        path = Path(data_dir) / f"{spec.name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(spec.name)
    return connection


def as_dicts(rows: DataFrame | pa.Table | Rows) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return (
        rows.to_pylist() if isinstance(rows, pa.Table) else [dict(row) for row in rows]
    )


def _null_safe_sort_key(values: Iterable[object]) -> list:
    return [(value is not None, value) for value in values]


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all), sorted.

    Returns scalars if exactly one column is named, and tuples otherwise.
    """
    selected_df = df.select(*columns) if columns else df
    tuples = sorted(
        (tuple(row.values()) for row in as_dicts(selected_df)), key=_null_safe_sort_key
    )
    return [value for (value,) in tuples] if len(columns) == 1 else tuples


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table | Rows, expected: DataFrame | pa.Table | Rows
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = as_dicts(actual), as_dicts(expected)
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict) -> list:
        return _null_safe_sort_key(
            row[name] for name in sorted(row, key=float_columns.__contains__)
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} are not {list(expected_row)}"
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ: {actual_row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def unreadable(files: Iterable[str]) -> Iterator[None]:
    """Temporarily zero out files to verify that the ``with`` block does not read them."""
    paths = [Path(unquote(urlsplit(uri).path)) for uri in files]
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)
