"""Assign sequence numbers to the rows of a log that successive jobs append to."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quoteyard.filesystem import Folder
from quoteyard.operators.grouping import with_increasing_id


def write_with_sequence_numbers(
    df: DataFrame,
    id_column: str,
    order_by: Sequence[str],
    counter_dir: Folder,
    write: Callable[[DataFrame], object],
) -> bool:
    """Assign IDs above the high-water mark and ``write`` the rows. Return False if there are none.

    The high-water mark is stored in ``counter_dir``, so the log is never scanned for it. The output
    is safe to use once this returns. If two calls overlap, the later one fails and can be retried.
    """
    version = counter_dir.count_numbered("numbers")
    observation = Observation()
    high_water_mark = (
        int(counter_dir.read_text(f"numbers/{version}/last")) if version else 0
    )
    write(
        with_increasing_id(df, id_column, order_by, high_water_mark).observe(
            observation, F.max(id_column).alias("last")
        )
    )
    if (max_id := observation.get["last"]) is not None:
        staging_dir = counter_dir.new_draft()
        counter_dir.write_text(f"{staging_dir}/last", str(max_id))
        counter_dir.publish(staging_dir, f"numbers/{version + 1}")
    return max_id is not None
