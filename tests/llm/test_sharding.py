"""Test rendezvous hashing for shard balance, stability and slot assignment."""

import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from rollmatch.llm import queries, sharding
from rollmatch.llm.corpus import read_table
from rollmatch.llm.sharding import (
    assign_shards,
    find_moved_rows,
    shard_for_key,
    write_shards,
)
from tests.llm.support import collect_by_id, create_df, uses_python_udf, spark_hash
from tests.support import to_multiset


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_and_slots_match_reference_rendezvous_hashing(spark):
    weights = {0: 1, 3: 2.5, 4: 0.5}
    expected = {}
    shard_sizes = Counter()
    hashes = {
        key: spark_hash(struct.pack("<q", 7), str(key).encode())
        for key in range(-5, 500)
    }

    def score_shard(key, shard):
        hash_value = (
            spark_hash(struct.pack("<q", hashes[key]), struct.pack("<i", shard)) % 2**64
        )
        return weights[shard] / -math.log(((hash_value >> 12) + 0.5) / 2**52)

    for key in sorted(hashes, key=hashes.get):
        shard = max(weights, key=lambda shard: score_shard(key, shard))
        expected[key] = (key, shard, shard_sizes[shard])
        shard_sizes[shard] += 1
    assert (
        collect_by_id(
            assign_shards(spark.range(-5, 500).toDF("doc_id"), weights, seed=7)
        )
        == expected
    )


def test_highest_shard_id_wins_score_ties(spark, monkeypatch):
    monkeypatch.setattr(sharding.F, "xxhash64", lambda *_: lit(1 << 62))
    assert spark.range(1).select(shard_for_key(col("id"), [2, 2, 1])).first()[0] == 1


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = dict(
        spark.range(80_000)
        .groupBy(shard_for_key(col("id"), [1, 0, 2, 5]))
        .count()
        .collect()
    )
    assert sizes == pytest.approx({0: 10_000, 2: 20_000, 3: 50_000}, rel=0.03)


def test_resharding_moves_minimal_rows(spark):
    keys_df = spark.range(45_000).toDF("doc_id")
    scale_up_moves = Counter(
        row.shard for row in find_moved_rows(keys_df, 8, 9).collect()
    )
    scale_down_moves = Counter(
        row.old_shard for row in find_moved_rows(keys_df, 3, {0: 1, 2: 1}).collect()
    )
    assert scale_up_moves == pytest.approx({8: 5_000}, rel=0.05)
    assert scale_down_moves == pytest.approx({1: 15_000}, rel=0.05)


def test_edge_case_rows_are_assigned_slots_and_written_by_shard(spark, tmp_path):
    rows = [
        *((n, "t") for n in range(200)),
        (1, "t"),
        (None, None),
        (None, ""),
        (-5, "x" * 10**6),
    ]
    docs_df = create_df(spark, rows).withColumns(
        {"_rank": lit("own"), "slot": lit("clash")}
    )
    assigned_df = assign_shards(docs_df, 3)
    actual = assigned_df.collect()
    assert_contiguous_slots(actual)
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (*row, "own") for row in rows
    )
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {key for key, _ in rows}
    )
    write_shards(assigned_df, str(tmp_path / "shards"), file_rows=50)
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(assigned_df.columns)
    ) == to_multiset(actual)


@pytest.mark.parametrize("shards", [0, [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key(col("doc_id"), shards)


def test_query_uses_key_based_sharding(spark, small_dir):
    result_df = queries.shard_assignment(spark, small_dir)
    actual = collect_by_id(result_df)
    assert_contiguous_slots(actual.values())
    for doc_id, doc in collect_by_id(read_table(spark, small_dir, "documents")).items():
        content, row = doc.text.encode(), actual[doc_id]
        assert row[1:4] == (len(content) + 1, zlib.crc32(content), "key")
        assert row.grown_shard in (row.shard, 8)
    assert not uses_python_udf(result_df)
