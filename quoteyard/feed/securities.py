"""Process the securities list, a feed of unknown length fetched in waves (batches of pages)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.feed.responses import (
    BATCH_KEY,
    ROW_ORDER,
    SECURITIES_BLOCK,
    filter_valid_rows,
    block_rows,
    first_failure,
    is_block,
    validate_rows,
    parse_statuses,
)
from quoteyard.operators.grouping import union_by_name, last_per_key, with_group_stats
from quoteyard.operators.joins import broadcast_if_small
from quoteyard.operators.ordered import OrderedGroups
from quoteyard.operators.reuse import materialize
from quoteyard.schemas import SECURITIES


@dataclass(frozen=True)
class SecurityFilter:
    """Selects the securities a job processes. Defaults to the shares traded on the main board."""

    is_traded: int = 1
    sec_group: str = "stock_shares"
    primary_boardid: str = "TQBR"

    def of(self, securities: DataFrame) -> DataFrame:
        """Return the securities that match all three filters."""
        return securities.filter(
            (F.col("is_traded") == self.is_traded)
            & (F.col("sec_group") == self.sec_group)
            & (F.col("primary_boardid") == self.primary_boardid)
        )

    def secids(self, securities: DataFrame) -> DataFrame:
        """Return the matching IDs, which are distinct because ``secid`` is the primary key."""
        return self.of(securities).select("secid")


MAIN_BOARD_SHARES = SecurityFilter()


def compute_wave_statuses(pages: DataFrame) -> DataFrame:
    """Compute ``wave_start``, ``refusal`` and ``failure`` for each wave of securities pages.

    A run ends at its first wave with a failed or empty page. That wave is rejected in full if a
    page failed, and accepted in full otherwise. Later waves are rejected with a null ``failure``.
    """
    waves = materialize(
        parse_statuses(pages)
        .groupBy(*BATCH_KEY)
        .agg(
            F.min("page_start").alias("wave_start"),
            first_failure().alias("failure"),
            F.bool_or(F.coalesce("row_count", F.lit(0)) == 0).alias("ends_run"),
        )
    )
    sort_key = F.struct("wave_start", "task_id")
    waves = with_group_stats(
        waves,
        ["run_id"],
        ["task_id"],
        last_wave=F.min(F.when(F.col("ends_run"), sort_key)),
    )
    is_past_end = sort_key > F.col("last_wave")
    reject_reason = F.when(is_past_end, "wave after the end of its run").otherwise(
        F.concat(F.lit("failed wave: "), "failure")
    )
    failure = F.when(is_past_end, None).otherwise(F.col("failure"))
    return waves.select(
        *BATCH_KEY,
        "wave_start",
        reject_reason.alias("refusal"),
        failure.alias("failure"),
    )


def get_pages_with_wave_status(
    responses: DataFrame, start_offset: int | None = None
) -> DataFrame:
    """Return the securities pages at or after ``start_offset``, joined with their wave status."""
    pages = responses.filter(is_block(SECURITIES_BLOCK))
    if start_offset:
        pages = pages.filter(F.col("page_start") >= start_offset)
    return pages.join(broadcast_if_small(compute_wave_statuses(pages)), BATCH_KEY)


def concatenate_page_rows(responses: DataFrame) -> DataFrame:
    """Return the unvalidated rows of each run's accepted waves, numbered in feed order.

    Row offsets are a running sum over pages rather than rows, so pages are exploded only last.
    """
    order_by = ["wave_start", "task_id", "page_start", "response_id"]
    secids = F.transform(block_rows(), lambda cells: F.get(cells, 0)).alias("secids")
    accepted = get_pages_with_wave_status(responses).filter(F.col("refusal").isNull())
    pages = materialize(
        accepted.select("run_id", *order_by, secids).dropDuplicates(["response_id"])
    )

    runs = OrderedGroups.of(pages, ["run_id"], order_by)
    pages = runs.last_before(pages, previous_task=F.col("task_id"))
    new_wave_flag = F.when(F.col("previous_task") != F.col("task_id"), 1).otherwise(0)
    pages = runs.sum_before(
        pages, waves_before=new_wave_flag, rows_before=F.size("secids")
    )
    return pages.select("*", F.posexplode("secids").alias("row_pos", "secid")).select(
        "run_id",
        (F.col("waves_before") + new_wave_flag).cast("int").alias("wave"),
        *ROW_ORDER,
        (F.col("rows_before") + F.col("row_pos")).alias("row_no"),
        "secid",
    )


def extract_valid_securities(responses: DataFrame) -> DataFrame:
    """Return the valid rows of the accepted waves."""
    return filter_valid_rows(
        validate_rows(get_pages_with_wave_status(responses), SECURITIES.data_fields)
    )


def versions(securities: DataFrame, responses: DataFrame) -> DataFrame:
    """Build each security's SCD Type 2 history from its stored row and its last row per feed run.

    A version is valid from ``valid_from`` until a later observation differs in any field.
    """
    columns = SECURITIES.data_columns
    incoming = extract_valid_securities(responses).select(
        *columns, "run_id", *ROW_ORDER, F.col("fetched_at").alias("valid_from")
    )
    stored = securities.select(
        *columns, F.coalesce("sys_updated", "sys_created").alias("valid_from")
    )
    # The stored row has null ordering columns, so it sorts before all feed rows.
    observations = materialize(
        union_by_name([stored, last_per_key(incoming, ["secid", "run_id"], ROW_ORDER)])
    )

    timeline = OrderedGroups.of(observations, ["secid"], ROW_ORDER)
    values = F.struct(*columns)
    changes = timeline.last_before(observations, before=values).filter(
        ~values.eqNullSafe(F.col("before"))
    )
    changes = timeline.sum_before(changes, earlier_versions=F.lit(1))
    changes = timeline.reversed().last_before(changes, valid_to=F.col("valid_from"))
    version = (F.col("earlier_versions") + 1).cast("int").alias("version")
    return changes.select("secid", version, *columns[1:], "valid_from", "valid_to")
