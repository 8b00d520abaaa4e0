"""Tests that shared MinHash bands are counted exactly and with minimal shuffling."""

import random
from collections import Counter

import pytest

from rollmatch.operators import band_counts, tiling
from tests.support import to_multiset, count_shuffled_rows, table


@pytest.mark.parametrize("range_hashes", [150, 600])
def test_counts_shared_bands_without_shuffling_a_row_per_band(
    spark, monkeypatch, range_hashes
):
    monkeypatch.setattr(band_counts, "RANGE_HASHES", range_hashes)
    rng = random.Random(1)
    rare_hashes = [rng.randrange(-(2**31), 2**31) for _ in range(500)]
    boundary_hashes = [-(2**31), -(2**30), -1, 0, 2**30, 2**31 - 1]
    rows = [
        ([rng.choice(rare_hashes), rng.choice(boundary_hashes), 0],) for _ in range(600)
    ]
    bands_df = table(spark, rows, "bands array<int>").repartition(3).checkpoint()
    shared_df = band_counts.count_shared_bands(bands_df, len(rows))
    assert count_shuffled_rows(shared_df) < len(rows) / 10
    counts = Counter(band for (hashes,) in rows for band in enumerate(hashes))
    assert to_multiset(shared_df) == to_multiset(
        (*band, count) for band, count in counts.items() if count > 1
    )


def test_large_groups_that_fit_one_tile_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_ROWS", 5)
    df = spark.range(2_000).selectExpr("id rec_no", "id div 10 key")
    pairs_df = tiling.tiled_self_join(df, ["key"])
    assert count_shuffled_rows(pairs_df) == 2_000
    assert pairs_df.count() == 200 * 45
