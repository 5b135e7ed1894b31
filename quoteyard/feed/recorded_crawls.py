"""Replay crawls of the securities list from recorded runs instead of the live feed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.feed.responses import SECURITIES_BLOCK, is_block
from quoteyard.operators.grouping import first_per_key, last_per_key
from quoteyard.operators.joins import skew_safe_lookup_join
from quoteyard.operators.reuse import materialize, staged
from quoteyard.sources.transport import NO_RECORDING_ERROR

_PAGE_KEY = ["run_id", "page_start"]
_RESPONSE_COLUMNS = ["response_id", "body", "error_message"]


@dataclass(frozen=True)
class RecordedCrawls:
    """The ``crawls`` in a log, and a transport that replays the latest response per run and page.

    ``pages`` is stored sorted by wave, so each round reads only the bodies of its own waves.
    """

    crawls: DataFrame
    pages: DataFrame

    def fetch(self, requests: DataFrame) -> DataFrame:
        in_wave_range = F.col("wave").between(
            *requests.agg(F.min("wave"), F.max("wave")).first()
        )
        recorded = self.pages.filter(in_wave_range).select(
            *_PAGE_KEY, F.struct(*_RESPONSE_COLUMNS).alias("answer")
        )
        response = F.col("answer")
        error = F.when(response.isNull(), NO_RECORDING_ERROR).otherwise(
            response["error_message"]
        )
        joined = requests.join(recorded, _PAGE_KEY, "left")
        return joined.select(
            *requests.columns, "answer.body", error.alias("error_message")
        )

    def fetch_waves(self, requests: DataFrame) -> DataFrame:
        """Fetch all waves at once. Replay sends no requests, so waves need not run in sequence."""
        return self.fetch(requests)


@contextmanager
def recorded_crawls(responses: DataFrame, wave_pages: int) -> Iterator[RecordedCrawls]:
    """Build one crawl per run of securities pages, using the offset and limit of its first page."""
    pages = responses.filter(is_block(SECURITIES_BLOCK))
    order_by = ["page_start", "response_id"]
    crawls = first_per_key(
        pages.select("run_id", "page_limit", *order_by), ["run_id"], order_by
    )
    crawls = materialize(crawls.drop("response_id").filter(F.col("page_limit") > 0))

    latest_pages = last_per_key(
        pages.select(*_PAGE_KEY, *_RESPONSE_COLUMNS), _PAGE_KEY, ["response_id"]
    )
    start_offsets = crawls.withColumnRenamed("page_start", "origin")
    relative_offset = F.col("page_start").cast("decimal(20,0)") - F.col("origin")
    wave = F.call_function(
        "div", relative_offset, F.col("page_limit").cast("bigint") * wave_pages
    )
    joined = skew_safe_lookup_join(
        latest_pages, start_offsets, ["run_id"], "page_start", "inner"
    )
    with staged(
        joined.select(*latest_pages.columns, wave.alias("wave")).orderBy("wave")
    ) as sorted_pages:
        yield RecordedCrawls(crawls, sorted_pages)
