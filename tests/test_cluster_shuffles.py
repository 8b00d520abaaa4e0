"""What follows from clusters is worked out with few shuffled rows, also without broadcasts."""

from unittest.mock import Mock, patch

import pytest

from rollmatch.operators import joins, pupils, sequences
from rollmatch.operators.clustering import Resolution
from rollmatch.operators.verdicts import ConstrainedResolution
from tests.support import (
    MODEL,
    create_pair_labels,
    to_multiset,
    count_shuffled_rows,
    settings,
    table,
)

N_RECORDS = 1_000


@pytest.fixture(autouse=True)
def little_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_CELLS", 40)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def register(spark):
    # Synthetic pupils. The first ten have three records each: an original, an exact duplicate, and
    # a misspelt one with a new enrolment number at a second school. The rest have one record each.
    pupil_id_expr = "if(id < 30, id - id % 3, id)"
    has_moved = "id < 30 AND id % 3 = 2"
    records_df = spark.range(N_RECORDS).selectExpr(
        "id rec_no",
        f"concat(md5(string({pupil_id_expr})), if({has_moved}, ' x', '')) nome",
        "'1/2/2010' birth_date",
        "'f' sexo",
        f"md5(string(-{pupil_id_expr})) m_name",
        f"string(CASE WHEN id = 999 THEN 2 WHEN {has_moved} THEN id ELSE {pupil_id_expr} END) matricula",
        f"if({has_moved}, 'b', 'a') inep",
        "2020 ano",
    )
    return records_df.localCheckpoint()


@pytest.fixture(scope="module")
def resolution(register):
    return Resolution(register, MODEL)


@pytest.fixture(scope="module")
def clusters(resolution):
    return resolution.clusters(["ano", "inep", "matricula"]).localCheckpoint()


def run_with_shuffle_count(spark, build_df):
    """Return the rows of ``build_df()`` and its shuffled row count, including checkpoints."""
    df_class = type(spark.range(0))
    shuffle_counts = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        shuffle_counts.append(count_shuffled_rows(df))
        return original_checkpoint(df)

    with patch.object(df_class, "checkpoint", checkpoint_spy):
        result_df = build_df()
    shuffle_counts.append(count_shuffled_rows(result_df))
    return to_multiset(result_df), sum(shuffle_counts)


def test_singletons_are_assigned_clusters_without_shuffle(resolution):
    linked_df = resolution.linked_records()
    clusters_df = resolution.clusters()
    assert count_shuffled_rows(linked_df) < 0.2 * N_RECORDS
    assert to_multiset(linked_df) == to_multiset(
        (n, n - n % 3, 3, 2) for n in range(30)
    )
    assert count_shuffled_rows(clusters_df) < 0.2 * N_RECORDS
    expected = (
        (n, n - n % 3, 3, True) if n < 30 else (n, n, 1, None) for n in range(N_RECORDS)
    )
    actual_df = clusters_df.selectExpr(
        "rec_no", "anchor_id", "cluster_size", "score > 0.9"
    )
    assert to_multiset(actual_df) == to_multiset(expected)


@pytest.mark.parametrize("gap", [1, 1_000_003])
def test_id_flags_are_exact_for_dense_and_sparse_ids(spark, gap):
    ids = [n * gap for n in range(-300, 300)] + [-(2**63), 2**63 - 1, None]
    lookup_ids = ids[::10] + ids[-2:]
    records_df, lookup_df = (
        table(spark, [(n,) for n in values], "rec_no bigint")
        for values in (ids, lookup_ids)
    )
    flagged_df = joins.with_id_flag(records_df, lookup_df.union(lookup_df), "is_wanted")
    assert count_shuffled_rows(flagged_df) < 0.3 * len(ids)
    assert to_multiset(flagged_df) == to_multiset(
        (n, n is not None and n in lookup_ids) for n in ids
    )


def test_only_labelled_members_are_joined_to_non_match_pairs(spark):
    members_df = spark.range(N_RECORDS).selectExpr(
        "id rec_no",
        "id - id % 10 anchor_id",
        "10 cluster_size",
        "0.9D least_p",
        "'' birth_date",
    )
    mock_resolution = Mock(threshold=0.5, members=lambda keep: members_df)
    labels_df = create_pair_labels(
        spark, [(20, 21)], [(0, 1), (0, 2), (9, 10), (30, -1)]
    )
    suspect_clusters, n_shuffled = run_with_shuffle_count(
        spark, lambda: pupils.find_suspect_clusters(mock_resolution, labels_df)
    )
    assert n_shuffled < 0.5 * N_RECORDS
    assert suspect_clusters == to_multiset([(0, 10, 0.9, 0, 2)])


def test_many_labels_are_applied_and_counted_without_shuffling_register(
    spark, register
):
    labels_df = create_pair_labels(
        spark, [(n, n + 1) for n in range(100, 130, 2)], [(0, 1)]
    )
    constrained = ConstrainedResolution(register, labels_df, MODEL)
    flagged_df = constrained.records.select("rec_no", "answered_id")
    assert count_shuffled_rows(flagged_df) == 0
    labelled_ids = {0, 1, *range(100, 130)}
    assert to_multiset(flagged_df) == to_multiset(
        (n, n if n in labelled_ids else None) for n in range(N_RECORDS)
    )

    clusters_df = register.selectExpr(
        "rec_no", "if(rec_no = 101, -1, rec_no div 2) anchor_id"
    )
    actual, n_shuffled = run_with_shuffle_count(
        spark, lambda: constrained.with_unmet_matches(clusters_df)
    )
    assert n_shuffled < 0.5 * N_RECORDS
    assert {row[0]: row[2] for row in actual} == {
        n: n in (100, 101) for n in range(N_RECORDS)
    }


def test_enrolment_history_shuffles_small_clusters_once(spark, register):
    members_df = register.selectExpr("*", "rec_no - rec_no % 10 anchor_id")
    history, n_shuffled = run_with_shuffle_count(
        spark,
        lambda: pupils.build_enrolment_history(members_df).select(
            "rec_no", "step_no", "previous_id"
        ),
    )
    assert n_shuffled < 1.2 * N_RECORDS
    assert history == to_multiset(
        (n, n % 10 + 1, n - 1 if n % 10 else None) for n in range(N_RECORDS)
    )


def test_previous_row_spans_range_partitions_with_skewed_groups(spark):
    key_expr = (
        "CASE WHEN id < 1500 THEN NULL WHEN id < 3000 THEN 0 ELSE id div 2 END key"
    )
    df = spark.range(3_100).selectExpr("id", key_expr)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lagged_df = sequences.with_previous_row(df, "key", [df.id], ["id"])
        actual = to_multiset(lagged_df.select("id", "place", "previous.id"))
    offsets = ((n, n % (1_500 if n < 3_000 else 2)) for n in range(3_100))
    assert actual == to_multiset(
        (n, offset + 1, n - 1 if offset else None) for n, offset in offsets
    )


def test_school_counts_include_singletons_without_self_join(resolution):
    schools_df = pupils.count_duplicates_by_school(resolution)
    assert count_shuffled_rows(schools_df) < 0.3 * N_RECORDS
    assert to_multiset(schools_df) == to_multiset(
        [("a", 990, 980, 0, 0, 0.0), ("b", 10, 10, 10, 10, 1.0)]
    )


def test_shared_enrolment_numbers_are_found_in_one_shuffle(clusters):
    shared_df = pupils.find_shared_numbers(clusters)
    assert count_shuffled_rows(shared_df) <= N_RECORDS
    assert to_multiset(shared_df) == to_multiset([("2", 2, 2, [0, 999])])


def test_cross_school_duplicate_count_skips_singletons(spark, clusters):
    schools, n_shuffled = run_with_shuffle_count(
        spark, lambda: pupils.count_cross_school_duplicates(clusters)
    )
    assert n_shuffled < 0.2 * N_RECORDS
    assert schools == to_multiset([(2020, "a", "b", 10, 10)])


def test_crosswalk_shuffles_singletons_only_if_they_hold_a_superseded_number(
    spark, clusters
):
    crosswalk, n_shuffled = run_with_shuffle_count(
        spark, lambda: pupils.number_crosswalk(clusters)
    )
    assert n_shuffled < 0.2 * N_RECORDS
    assert crosswalk == to_multiset(
        (n, str(n + 2), str(n), 1, n == 0) for n in range(0, 30, 3)
    )
