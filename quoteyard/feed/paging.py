"""Paginate any number of feeds of unknown length in parallel.

The frontier is a DataFrame with one row per active feed, holding its next offset. Each round
requests the next pages of all active feeds in one fetch, and the responses determine which stay
active. The number of Spark jobs therefore scales with the length of the longest feed rather than
the number of feeds, and exhausted feeds receive no further requests.

A round costs far more than a wave (a batch of a few pages). With a ``MultiBatchTransport``, which
itself skips waves past the end of a feed, crawl rounds therefore grow until each fills a chunk.

Each round is one step of the response log and reads only its own responses. The frontier is derived
from them, so a restart replays the stored rounds without requests and needs no separate checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteyard.feed.requests import Endpoints
from quoteyard.feed.responses import (
    BATCH_KEY,
    HISTORY_BLOCK,
    SECURITIES_BLOCK,
    parse_statuses,
)
from quoteyard.functions.encoding import stable_id
from quoteyard.functions.urls import overlay_parameters, parameters
from quoteyard.operators.joins import broadcast_if_small
from quoteyard.operators.reuse import materialize
from quoteyard.sources.answers import CHUNK_SIZE, ResponseLog, fetch_missing_responses
from quoteyard.sources.transport import Transport, MultiBatchTransport

RANGE_KEY = ["secid", "first_day", "last_day", "engine", "market"]
MAX_ROUNDS = 1_000_000
_PAGE_KEY = [*BATCH_KEY, "page_start"]
_CRAWL_PAGE_KEY = ["run_id", "page_start"]
_GROWTH_FACTOR = 4


def _offset_after(page_count: Column) -> Column:
    return F.try_add("page_start", F.col("page_limit") * page_count.cast("bigint"))


def _count_waves(count_col: str, pages_per_wave: int) -> Column:
    return F.floor(F.col(count_col) / pages_per_wave).cast("int")


def _advance_crawls(
    crawls: DataFrame, count_col: str, pages_per_wave: int
) -> DataFrame:
    """Advance each crawl's offset and wave by ``count_col`` pages, then drop that column."""
    wave = F.col("wave") + _count_waves(count_col, pages_per_wave)
    return crawls.withColumns(
        {"page_start": _offset_after(F.col(count_col)), "wave": wave}
    ).drop(count_col)


def _build_requests(pages: DataFrame) -> DataFrame:
    page_params = parameters(limit=F.col("page_limit"), start=F.col("page_start"))
    params = overlay_parameters(F.col("params"), page_params)
    return pages.dropna(subset=_PAGE_KEY).withColumn("params", params)


def range_id(page_size: int) -> Column:
    """Return the ``task_id`` shared by all pages of a range, derived from ``RANGE_KEY``."""
    return stable_id(*map(F.col, RANGE_KEY), F.lit(page_size))


@dataclass(frozen=True)
class _WaveFetcher:
    """Fetches several waves per crawl, up to and including the first with a failed or empty page.

    A crawl's responses (at most one chunk) go to a single file, so an interruption leaves no gaps.
    """

    transport: MultiBatchTransport

    def fetch(self, requests: DataFrame) -> DataFrame:
        response = F.struct("body", "error_message")
        statuses = parse_statuses(self.transport.fetch_waves(requests), answer=response)
        terminal_wave = F.when(F.zeroifnull("row_count") == 0, F.col("wave"))
        last_wave = F.ifnull(
            F.min(terminal_wave).over(Window.partitionBy("run_id")), "wave"
        )
        truncated = statuses.withColumn("last_wave", last_wave).filter(
            "wave <= last_wave"
        )
        return truncated.select(*requests.columns, "answer.*")


@dataclass(frozen=True)
class Paginator:
    """Fetches pages through ``transport`` and writes them to ``answers``, the log of one fetch.

    Raises an error if a feed has not ended after ``max_rounds`` rounds, or a crawl after that many
    waves. Responses fetched up to that point remain stored.
    """

    transport: Transport
    answers: ResponseLog
    endpoints: Endpoints
    chunk_size: int | None = CHUNK_SIZE
    max_rounds: int = MAX_ROUNDS

    def crawl(self, crawls: DataFrame, pages_per_wave: int) -> DataFrame:
        """Fetch the securities list for each ``(run_id, page_start, page_limit)`` row.

        Each wave is one batch of ``pages_per_wave`` pages. A crawl stops after the first wave with
        a failed or empty page. Crawls without a start offset or a positive limit are skipped.
        """
        if pages_per_wave < 1:
            raise ValueError("a wave has at least one page")
        frontier = crawls.filter(F.col("page_limit") > 0).select(
            "run_id",
            F.col("page_start").cast("bigint"),
            F.col("page_limit").cast("int"),
            F.lit(SECURITIES_BLOCK).alias("block_name"),
            self.endpoints.feed_url(SECURITIES_BLOCK).alias("url"),
            parameters().alias("params"),
            F.lit(0).alias("wave"),
        )
        return self._follow(
            frontier, "run_id", partial(self._next_waves, pages_per_wave)
        )

    def read_ranges(self, ranges: DataFrame, run_id: str, page_size: int) -> DataFrame:
        """Fetch the history responses for rows of ``RANGE_KEY`` columns, one batch per range.

        The offset advances by the number of rows received, so none are lost if the feed returns
        fewer than ``page_size`` per page. A range stops at its first failed or empty page. Ranges
        are deduplicated, and those with a null key column or reversed dates are skipped.
        """
        valid_ranges = (
            ranges.select(*RANGE_KEY)
            .dropna()
            .filter("first_day <= last_day")
            .distinct()
        )
        frontier = valid_ranges.select(
            F.lit(run_id).alias("run_id"),
            range_id(page_size).alias("task_id"),
            "engine",
            "market",
            F.lit(0).cast("bigint").alias("page_start"),
            F.lit(page_size).alias("page_limit"),
            F.lit(HISTORY_BLOCK).alias("block_name"),
            self.endpoints.feed_url("security_history").alias("url"),
            parameters(start_date=F.col("first_day"), end_date=F.col("last_day")).alias(
                "params"
            ),
        )
        return self._follow(frontier, "task_id", self._next_page)

    def _follow(
        self,
        frontier: DataFrame,
        feed_key: str,
        advance: Callable[[DataFrame, ResponseLog], DataFrame],
    ) -> DataFrame:
        """Return all responses for the frontier's feeds, identified by the ``feed_key`` column.

        ``advance`` stores one round's responses and returns the active feeds at their next offsets.
        """
        resumed = not self.answers.is_blank
        frontier = initial_frontier = materialize(frontier)
        step = 0
        while not frontier.isEmpty():
            if step == self.max_rounds:
                raise RuntimeError(f"a feed has not ended after {step} rounds")
            frontier = materialize(advance(frontier, self.answers.of_step(step)))
            step = step + 1
        if not resumed:
            return self.answers.read()
        # The previous attempt may have fetched feeds that are no longer requested.
        return self.answers.read().join(
            broadcast_if_small(initial_frontier.select(feed_key)), feed_key, "left_semi"
        )

    def _next_page(self, ranges: DataFrame, step_log: ResponseLog) -> DataFrame:
        fetch_missing_responses(
            _build_requests(ranges),
            self.transport,
            step_log,
            _PAGE_KEY,
            self.chunk_size,
        )
        row_counts = (
            parse_statuses(step_log.read())
            .filter("row_count > 0")
            .select(*BATCH_KEY, "row_count")
        )
        next_start = F.col("page_start") + F.col("row_count")
        return (
            ranges.join(row_counts, BATCH_KEY)
            .withColumn("page_start", next_start)
            .drop("row_count")
        )

    def _next_waves(
        self, pages_per_wave: int, crawls: DataFrame, step_log: ResponseLog
    ) -> DataFrame:
        num_waves = self._waves_at_once(pages_per_wave, crawls, step_log)
        page_index = F.explode(
            F.sequence(F.lit(0), F.lit(num_waves * pages_per_wave - 1))
        )
        pages = crawls.withColumn("page", page_index).withColumn(
            "turn", _count_waves("page", pages_per_wave)
        )
        pages = _advance_crawls(pages, "page", pages_per_wave)
        requests = _build_requests(
            pages.withColumn("task_id", F.concat_ws("/", "run_id", "wave"))
        )
        if num_waves == 1:
            fetch_missing_responses(
                requests, self.transport, step_log, _CRAWL_PAGE_KEY, self.chunk_size
            )
        else:
            fetch_missing_responses(
                requests,
                _WaveFetcher(self.transport),
                step_log,
                _CRAWL_PAGE_KEY,
                chunk_size=None,
            )
        page_counts = (
            parse_statuses(step_log.read())
            .groupBy("run_id")
            .agg(
                F.count("*").alias("asked"),
                F.count_if(F.col("row_count") > 0).alias("filled"),
            )
        )
        active_runs = page_counts.filter(
            f"filled = asked AND filled % {pages_per_wave} = 0"
        ).drop("asked")
        return _advance_crawls(
            crawls.join(active_runs, "run_id"), "filled", pages_per_wave
        )

    def _waves_at_once(
        self, pages_per_wave: int, crawls: DataFrame, step_log: ResponseLog
    ) -> int:
        """Return the number of waves to request in this round.

        Multiple waves must fit in one chunk so that they are sent in order. A round resumed after
        an interruption requests only the missing pages of its first wave.
        """
        num_crawls, min_wave, max_wave = crawls.agg(
            F.count("*"), F.min("wave"), F.max("wave")
        ).first()
        if max_wave >= self.max_rounds:
            raise RuntimeError(f"a feed has not ended after {max_wave} waves")
        if not (isinstance(self.transport, MultiBatchTransport) and step_log.is_blank):
            return 1
        max_pages = self.chunk_size // num_crawls if self.chunk_size else CHUNK_SIZE
        return max(
            1,
            min(
                (_GROWTH_FACTOR - 1) * min_wave + 1,
                max_pages // pages_per_wave,
                self.max_rounds - max_wave,
            ),
        )


def build_crawl_report(responses: DataFrame) -> DataFrame:
    """Return the wave, row count or error, and ``kept`` flag of each ``Paginator.crawl`` response.

    A page is kept unless any page in its wave failed. Waves have only a few pages, so the window
    partitions stay small.
    """
    return parse_statuses(responses).select(
        "run_id",
        "page_start",
        F.substring_index("task_id", "/", -1).cast("int").alias("wave"),
        F.col("row_count").cast("bigint"),
        F.col("failure").alias("error_message"),
        (F.count("failure").over(Window.partitionBy(*BATCH_KEY)) == 0).alias("kept"),
    )
