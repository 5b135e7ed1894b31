"""Tests for report edge cases, with brute-force checks for reports that SQL cannot express."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from quoteyard.analytics import queries, turnover
from quoteyard.catalog import load_reference_sql
from quoteyard.schemas import DIVIDENDS, HISTORY, TASK_EVENTS
from quoteyard.tasks.queries import approx_task_latency
from tests.support import as_dicts, connect_duckdb, frame, read_rows, values


def history(*all_series):
    return frame(HISTORY, [row for rows in all_series for row in rows])


def reference_holding_returns(data_dir):
    closes = defaultdict(dict)
    dividends = read_rows(data_dir, DIVIDENDS)
    primary_closes = (
        connect_duckdb(data_dir).sql(load_reference_sql("primary_closes")).fetchall()
    )
    for secid, tradedate, close, *_ in primary_closes:
        closes[secid][tradedate] = float(close)
    for secid, prices_by_day in sorted(closes.items()):
        first_day, last_day = min(prices_by_day), max(prices_by_day)
        if (last_day - first_day).days < 30:
            continue
        payouts = [
            (d["dividend_record_date"], float(d["dividend_value"]))
            for d in dividends
            if d["secid"] == secid
        ]
        cash_flows = [
            (day, amount)
            for day, amount in payouts
            if amount > 0 and first_day < day <= last_day
        ]
        cash_flows.append((last_day, prices_by_day[last_day]))
        low, high = -600.0, 700.0
        for _ in range(100):
            rate = (low + high) / 2
            present_value = sum(
                amount * math.exp(-rate * (day - first_day).days / 365)
                for day, amount in cash_flows
            )
            low, high = (
                (rate, high)
                if present_value > prices_by_day[first_day]
                else (low, rate)
            )
        yield secid, first_day, last_day, len(cash_flows) - 1, pytest.approx(
            math.exp(low), rel=1e-9, abs=0
        )


def test_holding_irr_matches_bisection_reference(spark, data_dir, rough_dir):
    for input_dir in (data_dir, rough_dir):
        assert values(queries.holding_irr(spark, input_dir)) == list(
            reference_holding_returns(input_dir)
        )


def assert_quantiles(estimates, probabilities, sample):
    sorted_sample, count = sorted(sample), len(sample)
    assert estimates == sorted(estimates)
    for estimate, p in zip(estimates, probabilities):
        low = math.floor((p - 0.005) * count)
        high = math.ceil((p + 0.005) * count) + 1
        assert (
            sorted_sample[max(low, 1) - 1]
            <= estimate
            <= sorted_sample[min(high, count) - 1]
        )


@pytest.fixture
def many_bars(spark):
    """Build enough bars to force sketch compaction, plus a board with one high-precision value."""
    trade_value_sql = "if(id = 0, 12345678901234567.891, hash(id) * 0.01 + 10000000)"
    return spark.range(60_000, numPartitions=4).select(
        F.expr("if(id = 0, 'LONE', if(id % 3 = 0, 'SMAL', 'TQBR'))").alias("boardid"),
        F.expr("date_add('2024-01-01', int(id % 89))").alias("tradedate"),
        F.expr("string(id % 25013)").alias("secid"),
        F.expr("if(id % 5 = 0, NULL, 'RUB')").alias("currencyid"),
        F.expr(trade_value_sql).cast("decimal(38,10)").alias("trade_value"),
    )


def test_turnover_quantile_rank_error_is_within_half_percent(many_bars):
    groups = defaultdict(list)
    for row in as_dicts(many_bars.filter("trade_value > 0")):
        groups[row["boardid"], row["currencyid"]].append(row["trade_value"])
    for board, currency, count, *estimates in values(turnover.quantiles(many_bars)):
        assert count == len(groups[board, currency])
        assert_quantiles(
            estimates, [0.1, 0.5, 0.9, 0.99], groups.pop((board, currency))
        )
    assert not groups


def test_approx_distinct_counts_are_within_three_percent(many_bars):
    groups = defaultdict(list)
    for row in as_dicts(many_bars.filter("trade_value > 0")):
        for board in (row["boardid"], None):
            for month in (row["tradedate"].replace(day=1), None):
                groups[board, month].append(row["secid"])
    estimates = {
        row[:2]: row[2:]
        for row in values(turnover.estimate_active_securities(many_bars))
    }
    assert estimates == {
        key: (len(secids), pytest.approx(len(set(secids)), rel=0.03))
        for key, secids in groups.items()
    }


@pytest.mark.parametrize("sliced", [False, True])
def test_task_latency_rank_error_is_within_half_percent(
    spark, rough_dir, request, sliced
):
    if sliced:
        request.getfixturevalue("large_groups")
    events = {
        (e["task_id"], e["event_seq"]): e for e in read_rows(rough_dir, TASK_EVENTS)
    }
    phases = {("created", "started"): "wait", ("started", "finished"): "run"}
    groups = defaultdict(list)
    for prev_event, event in pairwise(events[key] for key in sorted(events)):
        phase = prev_event["task_id"] == event["task_id"] and phases.get(
            (prev_event["kind"], event["kind"])
        )
        latency_ms = (event["event_at"] - prev_event["event_at"]) // timedelta(
            milliseconds=1
        )
        if phase and latency_ms >= 0:
            groups[event["task_type"], phase].append(latency_ms)
    for task_type, phase, count, *estimates in values(
        approx_task_latency(spark, rough_dir)
    ):
        assert count == len(groups[task_type, phase])
        assert_quantiles(estimates, [0.5, 0.95, 0.99], groups.pop((task_type, phase)))
    assert not groups
