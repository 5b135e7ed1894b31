"""Test the generic operators against brute-force results on random data with one hot key."""

import random
import statistics
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from quoteyard.operators.graph import connected_components, find_tree_roots
from quoteyard.operators.grouping import (
    union_by_name,
    first_per_key,
    last_per_key,
    with_increasing_id,
    top_n_per_key,
    with_group_stats,
)
from quoteyard.operators.joins import (
    broadcast_if_small,
    lookup_join,
    prefilter_by_batch,
    salted_lookup_join,
    deduplicate_by,
)
from quoteyard.operators.ordered import OrderedGroups, exact_median, has_large_group
from tests.support import frame, get_physical_plan, values


@pytest.fixture
def rows():
    rng = random.Random(7)
    keys = rng.choices(["hot", None, *"abcdefgh"], [12, 4, *[1] * 8], k=400)
    numbers = rng.choices([None, *range(-5, 20)], [20, *[1] * 25], k=400)
    return [
        {"n": n, "key": key, "value": value}
        for n, (key, value) in enumerate(zip(keys, numbers))
    ]


@pytest.fixture
def table(rows):
    return frame("n int, key string, value int", rows).repartition(4)


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["key"]].append(row)
    return groups


@pytest.fixture(params=["windows", "slices"])
def either_plan(request):
    if request.param == "slices":
        request.getfixturevalue("large_groups")
    return request.param


def test_first_and_last_per_key_preserve_nulls(rows, table):
    for select_fn, index in ((first_per_key, 0), (last_per_key, -1)):
        expected = sorted(
            tuple(group[index].values()) for group in group_by_key(rows).values()
        )
        assert values(select_fn(table, ["key"], ["n"]), "n", "key", "value") == expected


def test_top_n_per_key_applies_limit_before_shuffle(rows, table):
    top_df = top_n_per_key(table, ["key"], [F.desc("n")], 3)
    assert values(top_df, "n") == sorted(
        r["n"] for group in group_by_key(rows).values() for r in group[-3:]
    )
    assert "3, Partial" in get_physical_plan(top_df)


def test_group_stats_are_added_to_every_row_without_duplicates(rows, table):
    groups = group_by_key(rows)
    result_df = with_group_stats(
        table, ["key"], ["n"], size=F.count("*"), first=F.min("n")
    )
    assert values(result_df, "n", "size", "first") == [
        (row["n"], len(groups[row["key"]]), groups[row["key"]][0]["n"]) for row in rows
    ]


@pytest.mark.parametrize("backwards", [False, True])
def test_running_sum_and_last_value_over_preceding_rows(
    rows, table, either_plan, backwards
):
    groups = OrderedGroups.of(table, ["key"], ["n"])
    assert groups.sliced == (either_plan == "slices")
    groups = groups.reversed() if backwards else groups
    result_df = groups.last_before(
        groups.sum_before(table, total=F.col("value")), last=F.col("value")
    )
    expected, values_by_key = [], defaultdict(list)
    for row in reversed(rows) if backwards else rows:
        preceding = values_by_key[row["key"]]
        expected.append(
            (row["n"], sum(preceding), preceding[-1] if preceding else None)
        )
        preceding += [] if row["value"] is None else [row["value"]]
    assert values(result_df, "n", "total", "last") == sorted(expected)


def test_has_large_group_detects_only_groups_exceeding_partition_size(spark):
    df = spark.range(300_000).selectExpr(
        "id % 20 AS even", "if(id % 3 = 0, 0, id) AS hot"
    )
    assert not has_large_group(df, ["even"])
    assert has_large_group(df, ["hot"])
    assert not has_large_group(df.limit(3000), ["hot"])


def test_exact_median(rows, table, either_plan):
    groups = group_by_key(row for row in rows if row["value"] is not None)
    result_df = exact_median(table.dropna(subset=["value"]), ["key"], "value", ["n"])
    assert dict(values(result_df)) == {
        key: statistics.median(row["value"] for row in group)
        for key, group in groups.items()
    }


def test_increasing_ids_follow_sort_order_across_partitions(table, large_groups):
    ids = [
        seq
        for _, seq in values(
            with_increasing_id(table, "seq", ["n"], after=10), "n", "seq"
        )
    ]
    assert ids[0] == 11 and all(a < b for a, b in pairwise(ids))


def test_union_by_name_keeps_duplicates_and_fills_missing_columns():
    left_df = frame("a int", [{"a": 1}])
    right_df = frame("b int, a int", [{"a": 1, "b": 2}])
    assert values(union_by_name([left_df, left_df, right_df])) == [
        (1, None),
        (1, None),
        (1, 2),
    ]


def test_broadcast_depends_on_measured_size(table, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    keys_df = table.select("key").distinct()
    assert "BroadcastHashJoin" in get_physical_plan(
        table.join(broadcast_if_small(keys_df), "key")
    )
    assert "Broadcast" not in get_physical_plan(
        table.join(broadcast_if_small(keys_df, limit=10), "key")
    )


def test_lookup_join_allows_aqe_skew_join_optimization(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    facts_df = spark.range(20_000).withColumn("key", F.expr("if(id < 15000, 0, id)"))
    joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_find_tree_roots_handles_deep_chains_missing_parents_and_cycles():
    parents = {f"c{n}": f"c{n - 1}" for n in range(1, 300)} | {
        "c0": None,
        "alone": None,
    }
    parents |= {f"leaf{n}": "c128" for n in range(50)} | {
        "lost": "purged",
        "under": "lost",
    }
    parents |= {
        "self": "self",
        "x": "y",
        "y": "z",
        "z": "x",
        "tail": "x",
        "tip": "tail",
    }

    def find_root(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth, parents[node] is not None
            node = parents[node]
        return None, None, True

    edges = [{"node": node, "parent": parent} for node, parent in parents.items()]
    result_df = find_tree_roots(frame("node string, parent string", edges))
    assert values(result_df) == [(node, *find_root(node)) for node in sorted(parents)]


def test_connected_components_on_chain_star_and_random_graphs():
    rng = random.Random(5)
    chain = rng.sample(range(100), 100)
    edges = [*pairwise(chain), *[(250, leaf) for leaf in range(200, 250)]]
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    edges_df = frame(
        "high int, low int", [{"high": max(edge), "low": min(edge)} for edge in edges]
    )
    assert values(connected_components(edges_df)) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_salted_lookup_join_splits_hot_key_without_aqe(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    facts_df = spark.range(9000).selectExpr(
        "id", "if(id % 3 > 0, 1, nullif(id, 0)) AS key"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_lookup_join(facts_df, lookup_df, ["key"], "id")
    assert values(joined_df) == values(facts_df.join(lookup_df, "key", "left"))
    partition_sizes_df = (
        joined_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(values(partition_sizes_df, "count")) < 9000 / 4


def test_prefilter_pushes_small_batch_keys_down_to_scan(spark, tmp_path):
    spark.range(1000).write.parquet(str(tmp_path / "stored"))
    stored_df = spark.read.parquet(str(tmp_path / "stored"))
    filtered_df = prefilter_by_batch(stored_df, spark.range(5, 8), "id")
    assert values(filtered_df, "id") == [
        5,
        6,
        7,
    ] and "PushedFilters: [In(id" in get_physical_plan(filtered_df)
    assert prefilter_by_batch(stored_df, spark.range(0), "id").count() == 0
    assert set(range(900)) <= set(
        values(prefilter_by_batch(stored_df, spark.range(900), "id"), "id")
    )


def test_deduplicate_by_removes_duplicates():
    df = frame(
        "id int, body string",
        [{"id": n, "body": str(n)} for n in (1, 2, 2, None, None)],
    )
    assert values(deduplicate_by(df, "id")) == [(None, "None"), (1, "1"), (2, "2")]
