"""Tests for the blocking tables, using a hand-written blocking map and an enrolment register."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rollmatch.operators import blocking
from rollmatch.queries import blocking as queries
from rollmatch.queries.common_sql import with_ctes
from tests.support import to_multiset, table

BLOCKS = {"a": [1, 2, 3], "b": [1, 2, 3], "c": [2, 3, 4], "d": [5], "e": [4, 6]}


def create_blocking_map(spark, blocks):
    rows = [(key, rec_no) for key, members in blocks.items() for rec_no in members]
    return table(spark, rows, "block_key string, rec_no bigint")


def test_singleton_and_duplicate_blocks_are_pruned(spark):
    keys_df = create_blocking_map(spark, BLOCKS)
    assert {
        row.block_key for row in blocking.find_non_singleton_blocks(keys_df).collect()
    } == set("abce")
    assert to_multiset(blocking.get_canonical_blocks(keys_df)) == to_multiset(
        [("a", 3), ("c", 3), ("e", 2)]
    )


def test_coverage_lists_smaller_block_keys(spark):
    keys_df = create_blocking_map(spark, BLOCKS)
    members_df = blocking.get_block_members(
        keys_df, blocking.get_canonical_blocks(keys_df)
    )
    coverage_df = blocking.smaller_coverage(
        blocking.collect_blocks_per_record(members_df, "block_key"), "block_key"
    )
    smaller_ids = {
        (row.rec_no, row.block_key): row.smaller_ids for row in coverage_df.collect()
    }
    assert len(smaller_ids) == 8
    assert {membership: ids for membership, ids in smaller_ids.items() if ids} == {
        (2, "c"): ["a"],
        (3, "c"): ["a"],
        (4, "e"): ["c"],
    }


def test_large_blocks_differing_by_one_member_are_not_deduplicated(spark):
    shared_ids = [n for n in range(3001) if n not in (1500, 1501)]
    keys_df = create_blocking_map(
        spark,
        {"a": [*shared_ids, 1500], "b": [*shared_ids, 1501], "c": [1500, *shared_ids]},
    )
    assert to_multiset(blocking.get_canonical_blocks(keys_df)) == to_multiset(
        [("a", 3000), ("b", 3000)]
    )


def test_stored_coverage_yields_each_candidate_pair_once(spark, odd_dir, odd_sql):
    rows = queries.build_blocking_tables(spark, odd_dir).collect()
    members_sql = "SELECT *, count(*) OVER (PARTITION BY rec_no) FROM kept_members"
    assert to_multiset(
        (row.block_key, row.block_size, row.rec_no, row.n_blocks) for row in rows
    ) == to_multiset(odd_sql.sql(with_ctes(members_sql)).fetchall())
    blocks = {}
    for row in sorted(rows):
        blocks.setdefault(row.block_id, []).append(row)
    assert sorted(blocks) == list(range(1, len({row.block_key for row in rows}) + 1))
    actual_pairs = [
        (a.rec_no, b.rec_no)
        for members in blocks.values()
        for a, b in combinations(members, 2)
        if not set(a.smaller_ids) & set(b.smaller_ids)
    ]
    expected_pairs = odd_sql.sql(
        with_ctes("SELECT left_id, right_id FROM candidates")
    ).fetchall()
    assert to_multiset(actual_pairs) == to_multiset(expected_pairs)
