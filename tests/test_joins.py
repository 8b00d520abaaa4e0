"""Tests that skew-resistant joins and row numbering are correct and spread hot keys over tasks."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, spark_partition_id, when

from rollmatch.operators import joins, tiling
from rollmatch.operators.sequences import with_row_number, with_previous_row
from tests.support import to_multiset, get_physical_plan, settings, table

SCHEMA = "rec_no bigint, key string"


def generate_skewed_rows(count, seed):
    rng = random.Random(seed)
    return [
        (n, "hot" if rng.random() < 0.4 else str(rng.randrange(40)))
        for n in range(count)
    ]


@pytest.fixture(params=["whole", "tiled", "tiled without broadcast"])
def route(request, monkeypatch):
    if "tiled" in request.param:
        monkeypatch.setattr(tiling, "TILE_ROWS", 4)
    if "without broadcast" in request.param:
        monkeypatch.setattr(joins, "BROADCAST_CELLS", 0)


def test_tiled_self_join(spark, route):
    rows = generate_skewed_rows(90, seed=1)
    actual = tiling.tiled_self_join(table(spark, rows, SCHEMA), ["key"])
    expected = [(a[1], a[0], b[0]) for a, b in combinations(rows, 2) if a[1] == b[1]]
    assert to_multiset(actual) == to_multiset(expected)


def test_pairs_across(spark, route):
    left = generate_skewed_rows(20, seed=2)
    right = generate_skewed_rows(70, seed=3)
    actual = tiling.pairs_across(
        table(spark, left, SCHEMA), table(spark, right, SCHEMA), ["key"]
    )
    assert to_multiset(actual) == to_multiset(
        [(a[1], a[0], b[0]) for a in left for b in right if a[1] == b[1]]
    )


def test_large_block_is_distributed_across_partitions(spark):
    block = spark.range(5000).select(col("id").alias("rec_no"), lit("hot").alias("key"))
    pairs = tiling.tiled_self_join(block.checkpoint(), ["key"])
    partition_sizes = [
        row["count"] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 12_497_500
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_aqe_splits_skewed_group_aggregate_join(spark):
    key = when(col("id") < 20_000, -1).otherwise(col("id"))
    df = spark.range(60_000).select(key.alias("key"), md5(col("id").cast("string")))
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        actual = joins.with_group_aggregates(df, ["key"], F.count("*").alias("size"))
        assert sum(row["size"] == 20_000 for row in actual.collect()) == 20_000
    assert "skew=true" in get_physical_plan(actual)


def test_broadcasts_only_tables_within_size_limit(spark):
    df = spark.range(3)
    assert joins.broadcast_if_small(df, joins.BROADCAST_CELLS + 1) is df
    assert joins.broadcast_if_small(df, 3) is not df


def test_row_numbers_are_consecutive_across_uneven_partitions(spark):
    df = spark.range(0, 100, numPartitions=10).where("id < 7 OR id BETWEEN 45 AND 80")
    assert sorted(row.n for row in with_row_number(df, "n").collect()) == list(
        range(1, 44)
    )


def test_previous_row_crosses_range_partition_boundaries(spark):
    rows = generate_skewed_rows(200, seed=4)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = with_previous_row(
            table(spark, rows, SCHEMA), "key", [col("rec_no")], ["rec_no"]
        )
    expected = []
    for rec_no, key in rows:
        preceding_ids = [
            other_id
            for other_id, other_key in rows
            if other_key == key and other_id < rec_no
        ]
        expected.append(
            (rec_no, len(preceding_ids) + 1, max(preceding_ids, default=None))
        )
    assert to_multiset(
        actual.select("rec_no", "place", "previous.rec_no")
    ) == to_multiset(expected)


def test_compact_key_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_CELLS", 1_000)
    expected = {*range(-20_000, 20_000, 10), -(2**63), 2**63 - 1}
    boundary_ids = table(spark, [(-(2**63),), (2**63 - 1,)], "id bigint")
    keys, df = (
        spark.range(-20_000, 20_000, step).union(boundary_ids) for step in (10, 1)
    )
    actual = [
        row.id for row in joins.KeyFilter(keys, len(expected)).apply(df).collect()
    ]
    assert expected <= set(actual)
    assert len(set(actual)) == len(actual) < 1.1 * len(expected)


def test_groups_of_exploded_rows_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_CELLS", 100)
    df = spark.range(50).selectExpr(
        "id rec_no", "explode(sequence(id * 40, id * 40 + 39)) key"
    )
    plans, original_measure = [], tiling.measure

    def measure_spy(measured_df, *metrics):
        plans.append(get_physical_plan(measured_df))
        return original_measure(measured_df, *metrics)

    monkeypatch.setattr(tiling, "measure", measure_spy)
    assert tiling.pairs_across(df, df, ["key"]).count() == 2_000
    assert plans and not [plan for plan in plans if "BroadcastHashJoin [_group" in plan]
