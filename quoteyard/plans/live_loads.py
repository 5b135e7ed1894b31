"""Jobs that paginate the live feed to crawl the securities list and backfill bars by security.

Both write each response to the target's log as it arrives. Rerunning with the same ``run`` name,
such as after an interruption, requests only pages with no stored response. Failures are stored as
responses too, so use a new name to retry failed pages.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.feed.history import get_batch_failures
from quoteyard.feed.paging import RANGE_KEY, build_crawl_report, range_id
from quoteyard.feed.providers import LiveProvider
from quoteyard.feed.requests import DEFAULT_ENGINE, DEFAULT_MARKET, PAGE_SIZE, Endpoints
from quoteyard.operators.mutations import build_insert_rows
from quoteyard.operators.reuse import staged
from quoteyard.plans.feed_loads import backfill_history
from quoteyard.sources.answers import CHUNK_SIZE
from quoteyard.sources.transport import Transport
from quoteyard.sources.warehouse import Warehouse
from quoteyard.sources.writes import TableChange, append_new_rows
from quoteyard.spec import SYS_CREATED, Field, TableSpec

FAILED_RANGES = TableSpec(
    "failed_history_ranges",
    (
        Field("run_id", required=True),
        Field("task_id", required=True),
        Field("secid", required=True),
        Field("first_day", "date", required=True),
        Field("last_day", "date", required=True),
        Field("engine", required=True),
        Field("market", required=True),
        Field("reject_reason", required=True),
        SYS_CREATED,
    ),
    key=("run_id", "task_id"),
)


def crawl_securities(
    transport: Transport,
    target: Warehouse,
    endpoints: Endpoints,
    start: int = 0,
    page_size: int = PAGE_SIZE,
    wave_pages: int = LiveProvider.wave_pages,
    run: str | None = None,
) -> DataFrame:
    """Fetch the securities list from offset ``start`` and return the crawl report.

    No tables are modified. Responses are written to the target's log in the format that
    ``load_securities`` reads.
    """
    provider = LiveProvider(
        target,
        endpoints,
        transport,
        run=run,
        page_size=page_size,
        wave_pages=wave_pages,
    )
    return build_crawl_report(provider.securities(start))


def backfill_security_history(
    ranges: DataFrame,
    transport: Transport,
    target: Warehouse,
    endpoints: Endpoints,
    now: datetime,
    engine: str = DEFAULT_ENGINE,
    market: str = DEFAULT_MARKET,
    page_size: int = PAGE_SIZE,
    run: str | None = None,
    chunk_size: int | None = CHUNK_SIZE,
) -> TableChange:
    """Fetch and upsert bars for inclusive ``(secid, first_day, last_day)`` ranges.

    A range with a failed page is skipped entirely to avoid gaps in its series; other ranges still
    load. Failed ranges are recorded in ``failed_history_ranges`` and can be passed back to retry.
    """
    provider = LiveProvider(
        target,
        endpoints,
        transport,
        run=run,
        page_size=page_size,
        chunk_size=chunk_size,
    )
    market_ranges = ranges.withColumns(
        {"engine": F.lit(engine), "market": F.lit(market)}
    )
    with staged(market_ranges.select(*RANGE_KEY).distinct()) as requested_ranges:
        responses = provider.security_history(requested_ranges)
        failures = (
            get_batch_failures(responses)
            .withColumnRenamed("failure", "reject_reason")
            .dropna()
        )
        failed_ranges = requested_ranges.withColumn(
            "task_id", range_id(page_size)
        ).join(failures, "task_id")
        append_new_rows(
            target.table(FAILED_RANGES),
            build_insert_rows(failed_ranges, FAILED_RANGES, now),
        )
    return backfill_history(responses, target, now)
