"""Detect faults in conversations and repair them with minimum-cost edits from ``edit_search``.

A conversation that fits in one block is shuffled once and searched in full. A longer one is sorted
across the cluster and split into blocks. Each block is searched for every pair of states and
collapsed into one step of a shorter conversation, which is solved recursively. That solution gives
each block its entry and goal states. No search therefore covers more than one block of steps, and
the result is still optimal.
"""

from __future__ import annotations

import hashlib
import io
from collections import Counter, namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import count, groupby, islice, zip_longest
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteyard.llm.batches import Batches, map_batches
from quoteyard.llm.edit_search import (
    BLANK,
    DELETE,
    EXPECTED_ROLE,
    DUPLICATE,
    NEXT_STATE,
    INSERT,
    KEEP,
    REROLE,
    START,
    TRUNCATED,
    EditCosts,
    Move,
    Step,
    compose_steps,
    find_min_cost_path,
    turn_step,
)
from quoteyard.llm.expressions import fingerprint, text_or_empty
from quoteyard.operators.grouping import with_increasing_id, with_group_stats
from quoteyard.operators.joins import broadcast_if_small, null_safe_join
from quoteyard.operators.reuse import materialize

BLOCK_STEPS = 64
_ROWS_PER_BATCH = 1024
_WHITESPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_TRANSITIONS = {"su", "ua", "au"}
_TURN_ORDER = ["turn", "role", "text"]
_BLOCK_KEY = ["conv_id", "block"]

_STEPS_SCHEMA = "conv_id bigint, position bigint, step array<array<array<bigint>>>"
_STATES_SCHEMA = "conv_id bigint, block bigint, entry int, goal int"
_EDITS_SCHEMA = (
    "conv_id bigint, position bigint, edit string, cost bigint, role string, text string,"
    " turn bigint, old_role string, fault string"
)
_REPORT_SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint,"
    " illegal bigint, cost bigint, audit string, repaired_sha256 string"
)

Rows = Iterator[NamedTuple]
_Edit = namedtuple("_Edit", [column.split()[0] for column in _EDITS_SCHEMA.split(",")])


def _map_adjacent_groups(
    rows: DataFrame,
    key: Sequence[str],
    func: Callable[[Rows], Iterable[tuple]],
    ddl: str,
) -> DataFrame:
    """Stream each run of adjacent rows with the same ``key`` through ``func`` as named tuples."""
    schema = StructType.fromDDL(ddl)
    columns = rows.columns
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        row_type = namedtuple("Row", columns)
        input_rows = (
            row
            for batch in batches
            for row in map(row_type, *batch.to_pydict().values())
        )
        results = (
            row
            for _, group in groupby(input_rows, attrgetter(*key))
            for row in func(group)
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return map_batches(rows, process_partition, schema)


def _repartition_and_sort(
    rows: DataFrame, key: Sequence[str], order: Sequence[str] = ("position",)
) -> DataFrame:
    return rows.repartition(*key).sortWithinPartitions(*key, *order)


def _assign_blocks(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "block", F.call_function("div", F.col("position"), F.lit(BLOCK_STEPS))
    )


def _assign_single_block(rows: DataFrame) -> DataFrame:
    block_cols = {
        "block": F.lit(0),
        "entry": F.lit(START),
        "goal": F.lit(None).cast("int"),
    }
    return rows.withColumns(block_cols)


def _row_to_step(row: NamedTuple, costs: EditCosts) -> Step:
    if "step" not in row._fields:
        return turn_step(row.role[:1], row.fault, costs)
    return tuple(
        tuple(Move(cost, str(rank), next_state) for cost, rank, next_state in moves)
        for moves in row.step
    )


def _collapse_block(rows: Rows, costs: EditCosts) -> Iterator[tuple]:
    rows = list(rows)
    step = compose_steps([_row_to_step(row, costs) for row in rows], costs)
    yield rows[0].conv_id, rows[0].block, [
        [list(map(int, move)) for move in moves] for moves in step
    ]


def _propagate_states(rows: Rows, costs: EditCosts) -> Iterator[tuple]:
    """Yield each step's entry and goal states.

    The last step inherits the block's goal, so it can end the conversation.
    """
    rows = list(rows)
    entry, goal = rows[0].entry, rows[0].goal
    path = find_min_cost_path(
        [_row_to_step(row, costs) for row in rows], entry, goal, costs
    )
    inner_states = [move.state for move in path.moves[:-2]]
    for row, *states in zip(rows, [entry, *inner_states], [*inner_states, goal]):
        yield row.conv_id, row.position, *states


def _with_boundary_states(rows: DataFrame, costs: EditCosts) -> DataFrame:
    """Assign turns or steps to blocks and add each block's optimal ``entry`` and ``goal``."""
    rows = _assign_blocks(rows)
    collapse = partial(_collapse_block, costs=costs)
    propagate = partial(_propagate_states, costs=costs)
    steps_df = materialize(
        _map_adjacent_groups(
            _repartition_and_sort(rows.drop("text"), _BLOCK_KEY),
            _BLOCK_KEY,
            collapse,
            _STEPS_SCHEMA,
        )
    )
    steps_df = (
        _assign_single_block(steps_df)
        if _find_long_conversations(steps_df).isEmpty()
        else _with_boundary_states(steps_df, costs)
    )
    states_df = _map_adjacent_groups(
        _repartition_and_sort(steps_df, _BLOCK_KEY),
        _BLOCK_KEY,
        propagate,
        _STATES_SCHEMA,
    )
    return null_safe_join(rows, states_df, _BLOCK_KEY)


def _find_long_conversations(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("conv_id")
        .count()
        .where(F.col("count") > BLOCK_STEPS)
        .select("conv_id")
    )


def _with_turn_positions(turns: DataFrame) -> DataFrame:
    """Number turns and flag duplicates without moving a whole conversation to one partition."""
    # An arbitrary unique ID breaks ties, so the sort can spread identical rows across partitions.
    indexed_df = materialize(
        turns.withColumn("position", F.monotonically_increasing_id())
    )
    ordered_df = materialize(
        with_increasing_id(
            indexed_df, "position", ["conv_id", *_TURN_ORDER, "position"], -1
        )
    )
    hashed_df = ordered_df.withColumn("saying", fingerprint())
    key = ["conv_id", "role", "saying"]
    stats_df = with_group_stats(hashed_df, key, ["position"], first=F.min("position"))
    is_duplicate = (F.col("position") > F.col("first")) & ~F.col("fault").eqNullSafe(
        BLANK
    )
    fault = F.when(is_duplicate, DUPLICATE).otherwise(F.col("fault"))
    return stats_df.withColumn("fault", fault).select(*ordered_df.columns)


@lru_cache(maxsize=4096)
def _find_best_moves(
    turns: tuple[tuple[str, str | None], ...],
    entry: int,
    goal: int | None,
    costs: EditCosts,
) -> tuple[Move, ...]:
    """Return the optimal moves. Cached, as most conversations share a few role/fault patterns."""
    return find_min_cost_path(
        [turn_step(*turn, costs) for turn in turns], entry, goal, costs
    ).moves


def _generate_edits(rows: Rows, costs: EditCosts) -> Iterator[tuple]:
    """Yield the edits for one block. There are at most four per turn."""
    rows, faults, seen = list(rows), [], set()
    for row in rows:
        is_duplicate = row.fault != BLANK and (row.role, row.text) in seen
        faults.append(DUPLICATE if is_duplicate else row.fault)
        seen.add((row.role, row.text))
    first_row = rows[0]
    pattern = tuple(zip((row.role[:1] for row in rows), faults))
    state = first_row.entry
    positions = count(4 * BLOCK_STEPS * first_row.block)
    moves = _find_best_moves(pattern, state, first_row.goal, costs)
    for move, row, fault in zip_longest(moves, rows, faults):
        cost = move.cost
        for edit in move.audit:
            common_fields = first_row.conv_id, next(positions), edit
            if edit == INSERT:
                yield *common_fields, costs.insert, EXPECTED_ROLE[
                    state
                ], "", None, None, None
                state = NEXT_STATE[state]
                cost = cost - costs.insert
            else:
                role = {KEEP: row.role, REROLE: EXPECTED_ROLE[state], DELETE: None}[
                    edit
                ]
                yield *common_fields, cost, role, row.text, row.turn, row.role, fault
        state = move.state


def _summarize_edits(edits: Rows) -> Iterator[tuple]:
    faults = Counter()
    audit = io.StringIO()
    digest = hashlib.sha256()
    separator = ""
    gaps = illegal = cost = 0
    previous = None
    for row in edits:
        cost += row.cost
        audit.write(row.edit)
        if row.edit != DELETE:
            digest.update(f"{separator}{row.role}:{row.text}".encode())
            separator = "\n"
        if row.edit != INSERT:
            faults[row.fault] += 1
            if previous:
                illegal += (
                    previous.old_role[:1] + row.old_role[:1]
                    not in _VALID_ROLE_TRANSITIONS
                )
                gaps += (
                    0 if previous.turn is None else max(row.turn - previous.turn - 1, 0)
                )
            previous = row
    counts = [
        min(gaps, 2**63 - 1),
        *(faults[name] for name in (BLANK, DUPLICATE, TRUNCATED)),
    ]
    yield previous.conv_id, *counts, illegal, cost, audit.getvalue(), digest.hexdigest()


def _edit_and_summarize(rows: Rows, costs: EditCosts) -> Iterator[tuple]:
    """Edit and summarize a single-block conversation, serializing its text to Python only once."""
    return _summarize_edits(map(_Edit._make, _generate_edits(rows, costs)))


def _detect_text_fault(text: Column) -> Column:
    trimmed = F.rtrim(text, F.lit(_WHITESPACE))
    is_complete = trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
    return F.when(trimmed == "", BLANK).when(~is_complete, TRUNCATED)


class ConversationRepair:
    """Repair conversations given as ``(conv_id, turn, role, text)`` rows.

    Each turn gets the first fault that applies: ``blank`` if its text is only whitespace,
    ``duplicate`` if an earlier turn has the same role and text, and ``truncated`` if its text does
    not end in one of ``.!?``. Blank and duplicate turns are always deleted. Roles are matched by
    their first letter. Among equal-cost repairs, the one whose audit string sorts first is chosen.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text. A null role or
    text is treated as empty, null IDs form one conversation, and a repeated row is a duplicate. A
    task buffers up to about a thousand full texts. Other columns are ignored, and empty input
    produces empty output.
    """

    def __init__(self, turns: DataFrame, costs: EditCosts = EditCosts()):
        turns = turns.select(
            F.col("conv_id").cast("bigint"),
            F.col("turn").cast("bigint"),
            text_or_empty("role").alias("role"),
            text_or_empty().alias("text"),
            _detect_text_fault(text_or_empty()).alias("fault"),
        )
        edit_block = partial(_generate_edits, costs=costs)
        long_ids_df = broadcast_if_small(_find_long_conversations(turns))
        short_df = null_safe_join(turns, long_ids_df, ["conv_id"], "left_anti")
        short_df = _assign_single_block(
            _repartition_and_sort(short_df, ["conv_id"], _TURN_ORDER)
        )
        self._short = _map_adjacent_groups(
            short_df, _BLOCK_KEY, edit_block, _EDITS_SCHEMA
        )
        self._reported = _map_adjacent_groups(
            short_df,
            _BLOCK_KEY,
            partial(_edit_and_summarize, costs=costs),
            _REPORT_SCHEMA,
        )
        self._long = None
        if not long_ids_df.isEmpty():
            long_df = _with_turn_positions(
                null_safe_join(turns, long_ids_df, ["conv_id"], "left_semi")
            )
            blocks_df = _repartition_and_sort(
                _with_boundary_states(long_df, costs), _BLOCK_KEY
            )
            self._long = _map_adjacent_groups(
                blocks_df, _BLOCK_KEY, edit_block, _EDITS_SCHEMA
            )

    def edits(self) -> DataFrame:
        """Return one row per ``edit`` (K, R, D or I) with its ``cost``.

        ``position`` orders the edits within a conversation and may have gaps. ``role`` and ``text``
        are the values after the edit, with a null role for a deletion. ``turn``, ``old_role`` and
        ``fault`` describe the original turn and are null for an insertion, whose text is empty.
        """
        return self._short if self._long is None else self._short.union(self._long)

    def conversations(self) -> DataFrame:
        """Return the repaired turns as ``(conv_id, position, role, text)``."""
        retained_df = self.edits().where(F.col("edit") != DELETE)
        return retained_df.select("conv_id", "position", "role", "text")

    def report(self) -> DataFrame:
        """Return one row per conversation with its fault counts, ``cost``, ``audit`` and digest.

        ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions
        between adjacent turns. ``repaired_sha256`` hashes the repaired ``role:text`` lines. The
        digest cannot be computed in parallel, so the edits of a long conversation are streamed
        through a single task, which keeps only the audit string in memory.
        """
        if self._long is None:
            return self._reported
        sorted_df = _repartition_and_sort(self._long, ["conv_id"])
        return self._reported.union(
            _map_adjacent_groups(
                sorted_df, ["conv_id"], _summarize_edits, _REPORT_SCHEMA
            )
        )
