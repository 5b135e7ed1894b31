"""Named queries that read or export the stored tables in a data directory."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteyard.operators.grouping import union_by_name
from quoteyard.schemas import DIVIDENDS, HISTORY, MESSAGES, SECURITIES
from quoteyard.session import new_work_dir, run_together
from quoteyard.settings import AS_OF
from quoteyard.sources.adhoc_sql import run_sql
from quoteyard.sources.data_folder import DataFolder
from quoteyard.sources.export import FORMATS, export, read_export
from quoteyard.sources.history_reads import (
    read_bars_in_ranges,
    read_bars_for_days,
    filter_by_trade_dates,
)
from quoteyard.sources.warehouse import create_scratch_warehouse

_REPORT_DAYS = (
    "2023-12-29",
    "2024-02-28",
    "2024-02-29",
    "2024-03-01",
    "2024-03-03",
    "2024-06-28",
)
_DIVIDEND_WINDOW_DAYS = 10

_BARS_BY_ISSUER_TITLE_SQL = """
    SELECT s.secid, s.emitent_title, coalesce(h.bars, 0) AS bars, h.last_tradedate
    FROM securities_dict s
    LEFT JOIN (
        SELECT secid, count(*) AS bars, max(tradedate) AS last_tradedate
        FROM securities_hist
        WHERE tradedate >= :since
        GROUP BY secid
    ) h ON h.secid = s.secid
    WHERE s.is_traded = :traded AND contains(s.emitent_title, :title_part)
"""


def history_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars of all securities on a fixed set of reporting dates."""
    _, warehouse = create_scratch_warehouse(spark, data_dir)
    return read_bars_for_days(
        warehouse.table(HISTORY), [date.fromisoformat(d) for d in _REPORT_DAYS]
    )


def history_by_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's bars within ten days of any of its dividend record dates."""
    data_folder = DataFolder(spark, data_dir)
    ranges_df = data_folder.read(DIVIDENDS).select(
        "secid",
        F.date_sub("dividend_record_date", _DIVIDEND_WINDOW_DAYS).alias("first_day"),
        F.date_add("dividend_record_date", _DIVIDEND_WINDOW_DAYS).alias("last_day"),
    )
    return read_bars_in_ranges(data_folder.read(HISTORY), ranges_df)


def sql_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recent bars per traded security, filtered by issuer title, using parameterized SQL."""
    data_folder = DataFolder(spark, data_dir)
    tables = {spec.name: data_folder.read(spec) for spec in (SECURITIES, HISTORY)}
    parameters = {"traded": 1, "title_part": "'s", "since": date(2024, 1, 1)}
    return run_sql(spark, _BARS_BY_ISSUER_TITLE_SQL, tables, parameters)


def export_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the securities table through JSON and CSV exports and union the results."""
    securities_df = DataFolder(spark, data_dir).read(SECURITIES)
    export_dir = new_work_dir(spark, "export")

    def round_trip(file_format: str) -> DataFrame:
        path = f"{export_dir}/{file_format}"
        export(securities_df, path, file_format)
        df = read_export(spark, path, file_format, securities_df.schema)
        return df.select(F.lit(file_format).alias("file_format"), "*")

    return union_by_name(
        run_together(spark, *[partial(round_trip, fmt) for fmt in FORMATS])
    )
