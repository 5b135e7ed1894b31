"""Generate a dirty copy of a dataset by injecting synthetic data quality issues for testing."""

from __future__ import annotations

import json
import random
from datetime import timedelta
from pathlib import Path

from quoteyard.schemas import LOG_TABLES, STORED_TABLES
from quoteyard.spec import TableSpec
from tests.support import append_parquet_file, read_rows

# Columns where about a third of the rows are set to a single hot value to simulate skew.
SKEWED_COLUMNS = {
    "securities_dict": ["isin", "emitent_id"],
    "securities_hist": ["boardid"],
    "security_dividends": ["secid"],
    "task_registry": ["parent_task_id"],
    "dividend_pages": ["secid"],
    "queue_messages": ["header"],
    "queue_deliveries": ["consumer"],
    "task_events": ["task_id"],
}
# A single failed response invalidates a whole batch or run, so the feed logs use lower rates.
CORRUPTION_RATES = {"feed_responses": 0.01, "dictionary_responses": 0.002}
EDGE_CASE_VALUES = [
    None,
    "",
    "n/a",
    "007",
    "-0",
    "1e3",
    2.5,
    2**31,
    "2024-02-30",
    "x" * 60,
    'q"\\ 5 💰',
]


def _corrupt_response_rows(
    body: str | None, block_name: str, rng: random.Random
) -> str | None:
    try:
        payload = json.loads(body)
        rows = payload[block_name]["data"]
    except (TypeError, ValueError, KeyError):
        return body
    for row in rows:
        if rng.random() < 0.15:
            row[rng.randrange(len(row))] = rng.choice(EDGE_CASE_VALUES)
    if rows and rng.random() < 0.2:
        rows.append(rng.choice([None, 5, "[1]", {}, [], rows[0]]))
        payload["note"] = 1
    return json.dumps(payload)


def _perturb_rows(rows: list[dict], spec: TableSpec, rng: random.Random) -> list[dict]:
    rate = CORRUPTION_RATES.get(spec.name, 0.05)
    original_rows = [dict(row) for row in rows]
    for row in rows:
        for field in map(spec.field, spec.public_columns):
            if rng.random() < rate:
                row[field.name] = rng.choice(original_rows)[field.name]
            elif rng.random() < rate and not field.required:
                row[field.name] = None
            if field.type == "timestamp_ntz" and row[field.name] and rng.random() < 0.5:
                minute_start = row[field.name].replace(second=0, microsecond=0)
                row[field.name] = minute_start + timedelta(
                    microseconds=rng.choice([0, 0, 1])
                )
        for name in SKEWED_COLUMNS.get(spec.name, []):
            if rng.random() < 1 / 3:
                row[name] = next(
                    original[name] for original in original_rows if original[name]
                )
        if "body" in row:
            row["body"] = _corrupt_response_rows(row["body"], row["block_name"], rng)
    rows = list({tuple(row[name] for name in spec.key): row for row in rows}.values())
    if spec in LOG_TABLES:
        rows += rows[::7] + [rows[len(rows) // 2]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def write_dirty_dataset(source_dir: str, output_dir: Path, seed: int = 1) -> Path:
    """Write a copy of the dataset with injected data quality issues.

    Adds nulls, swapped values, timestamp ties, malformed feed values, hot keys and many duplicates.
    Required columns stay non-null, and rows that share a key are always exact duplicates.
    """
    rng = random.Random(seed)
    for spec in (*STORED_TABLES, *LOG_TABLES):
        rows = _perturb_rows(read_rows(source_dir, spec), spec, rng)
        append_parquet_file(output_dir, spec, rows[::2])
        append_parquet_file(output_dir, spec, rows[1::2])
    return output_dir
