"""Tests that matching joins shuffle few rows, even with too many groups to broadcast."""

import pytest

from rollmatch.operators import joins, tiling
from rollmatch.operators.pairs import generate_candidate_pairs
from tests.support import to_multiset, count_shuffled_rows, settings


@pytest.fixture(autouse=True)
def little_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_CELLS", 90)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_self_join_skips_singletons_and_shuffles_small_groups_once(spark, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_ROWS", 5)
    key_expr = "CASE WHEN id < 6 THEN -1 WHEN id < 606 THEN id div 2 ELSE id END key"
    pairs = tiling.tiled_self_join(
        spark.range(3_000).selectExpr("id rec_no", key_expr), ["key"]
    )
    assert 600 < count_shuffled_rows(pairs) < 700
    assert pairs.count() == 15 + 300


def test_tiling_shuffle_volume_scales_linearly_with_group_size(spark, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_ROWS", 10)
    blocks = (
        spark.range(size).selectExpr("id rec_no", "'hot' key") for size in (80, 320)
    )
    small_count, large_count = (
        count_shuffled_rows(tiling.tiled_self_join(b.checkpoint(), ["key"]))
        for b in blocks
    )
    assert 0 < large_count < 5 * small_count


def test_identical_blocks_are_joined_once(spark):
    keys_expr = "sequence(id div 2 * 5, id div 2 * 5 + 4) keys"
    pairs = generate_candidate_pairs(
        spark.range(200).selectExpr("id rec_no", keys_expr)
    )
    assert 200 <= count_shuffled_rows(pairs) < 250
    actual = pairs.select("left_id", "right_id", "block_key")
    assert to_multiset(actual) == to_multiset(
        (2 * n, 2 * n + 1, 5 * n) for n in range(100)
    )
