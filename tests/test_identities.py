"""Tests for stable pupil IDs across runs, checked against a pure-Python reference."""

import random
from collections import Counter
from itertools import count

import pytest

from rollmatch.plans.identities import PupilIdStore
from tests.support import Stopped, to_multiset, fail_on_table_write, table


def create_clusters_df(spark, clusters):
    rows = [(rec_no, min(cluster)) for cluster in clusters for rec_no in cluster]
    return table(spark, rows, "rec_no bigint, anchor_id bigint")


def reference_id_assignment(ids, retired, clusters):
    """Return the expected output rows, ID mapping and retired IDs for a subsequent run."""
    anchors = {rec_no: min(cluster) for cluster in clusters for rec_no in cluster}
    overlaps = Counter(
        (ids[rec_no], anchor) for rec_no, anchor in anchors.items() if rec_no in ids
    )
    successors = dict(sorted(overlaps, key=lambda pair: (overlaps[pair], -pair[1])))
    inherited = {
        anchor: old_id for old_id, anchor in sorted(successors.items(), reverse=True)
    }
    unused_ids = (n for n in count(1) if n not in retired and n not in ids.values())
    pupil_ids = inherited | dict(
        zip(sorted(set(anchors.values()) - set(inherited)), unused_ids)
    )
    rows = [
        (n, anchor, ids.get(n), inherited.get(anchor), pupil_ids[anchor])
        for n, anchor in anchors.items()
    ]
    redirects = retired | {old_id: old_id for old_id in ids.values()}
    redirects = {
        old_id: pupil_ids.get(successors.get(current_id))
        for old_id, current_id in redirects.items()
    }
    updated_retired = {
        old_id: current_id
        for old_id, current_id in redirects.items()
        if old_id != current_id
    }
    return rows, {row[0]: row[-1] for row in rows}, updated_retired


def test_ids_carry_over_cluster_growth_merges_splits_and_anchor_deletion(
    spark, tmp_path
):
    store = PupilIdStore(spark, str(tmp_path))
    max_id = 2**63 - 1
    store.carry_over(
        create_clusters_df(spark, [{1, 2, 3}, {4}, {5, 6}, {7, 8}, {9, 10}, {max_id}])
    )
    next_clusters = create_clusters_df(
        spark, [{1}, {2, 3}, {0, 4, 5, 6}, {8}, {9}, {10}, {11}]
    )
    expected = {1: 2, 2: 1, 3: 1, 0: 4, 4: 4, 5: 4, 6: 4, 8: 7, 9: 9, 10: 3, 11: 6}
    for _ in range(2):
        assert (
            dict(store.carry_over(next_clusters).select("rec_no", "pupil_id").collect())
            == expected
        )
        assert to_multiset(store.records()) == to_multiset(expected.items())
        assert to_multiset(store.retired()) == to_multiset([(5, 4), (max_id, None)])


def test_random_runs_match_reference_after_write_failure(spark, tmp_path):
    rng, path = random.Random(3), f"{tmp_path}/ids"

    def generate_clusters():
        assignments = [
            (rec_no, rng.randrange(14)) for rec_no in rng.sample(range(-3, 40), 30)
        ]
        return [
            {n for n, label in assignments if label == cluster_id}
            for cluster_id in {label for _, label in assignments}
        ]

    initial_clusters = generate_clusters()
    retired = {}
    ids = {rec_no: min(cluster) for cluster in initial_clusters for rec_no in cluster}
    actual = PupilIdStore(spark, path).carry_over(
        create_clusters_df(spark, initial_clusters)
    )
    assert to_multiset(actual) == to_multiset(
        (n, anchor, None, None, anchor) for n, anchor in ids.items()
    )
    with fail_on_table_write("ids"), pytest.raises(Stopped):
        PupilIdStore(spark, path).carry_over(
            create_clusters_df(spark, generate_clusters())
        )
    for next_clusters in (generate_clusters(), generate_clusters(), []):
        store, (expected, ids, retired) = PupilIdStore(
            spark, path
        ), reference_id_assignment(ids, retired, next_clusters)
        assert to_multiset(
            store.carry_over(create_clusters_df(spark, next_clusters))
        ) == to_multiset(expected)
        assert to_multiset(store.retired()) == to_multiset(retired.items()) and retired
