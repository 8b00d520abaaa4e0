"""Tests for connected components, average linkage and the report, using brute-force and known results."""

import random
from dataclasses import replace
from itertools import combinations

import pytest
from pyspark.sql.functions import col, collect_list, lit

from rollmatch.operators import components, linkage
from rollmatch.operators.clustering import Resolution, aggregate_edges
from rollmatch.operators.pairs import generate_record_pairs, score_pairs
from rollmatch.plans.results import store_cluster_members, store_final_anchors
from rollmatch.sources.tables import StoredTable
from tests import brute_force
from tests.support import MODEL, WEIGHTS, create_pair_labels, to_multiset, people, table

EDGE_SCHEMA = "left_id bigint, right_id bigint"


def create_weighted_edges(spark, scores):
    """Build record-level edges within each component for ``average_linkage``; scores are in millionths."""
    component_ids = brute_force.components(
        [pair for pair, score in scores.items() if score > 500_000]
    )
    rows = [
        (component_ids[a], a, b, 1, 1, score)
        for (a, b), score in scores.items()
        if a in component_ids and component_ids[a] == component_ids.get(b)
    ]
    return table(
        spark,
        rows,
        ", ".join(f"{n} bigint" for n in ["component_id", *linkage.EDGE_COLUMNS]),
    )


@pytest.mark.parametrize("remainder", [0, 30, 100_000])
def test_connected_components_match_brute_force_on_random_graph(
    spark, monkeypatch, remainder
):
    monkeypatch.setattr(components, "REMAINDER_EDGES", remainder)
    rng = random.Random(1)
    edges = [tuple(rng.sample(range(-60, 60), 2)) for _ in range(70)]
    component_ids = brute_force.components(edges)
    expected = [
        (node, min_id, list(component_ids.values()).count(min_id))
        for node, min_id in component_ids.items()
    ]
    assert to_multiset(
        components.connected_components(table(spark, edges, EDGE_SCHEMA))
    ) == to_multiset(expected)


def test_long_chain_converges_in_few_passes(spark, monkeypatch):
    monkeypatch.setattr(components, "REMAINDER_EDGES", 20)
    monkeypatch.setattr(components, "MAX_PASSES", 10)
    chain_df = spark.range(999).select("id", col("id") + 1).toDF("left_id", "right_id")
    estimates = capture_size_estimates(monkeypatch, components)
    components_df = components.connected_components(chain_df)
    assert len(estimates) > 2 and max(estimates) < 100_000
    assert to_multiset(
        components_df.groupBy("component_id", "n_nodes").count()
    ) == to_multiset([(0, 1000, 1000)])


def test_connected_components_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(components, "REMAINDER_EDGES", 0)
    monkeypatch.setattr(components, "MAX_PASSES", 1)
    with pytest.raises(components.ComponentsNotConvergedError):
        components.connected_components(
            table(spark, [(n, n + 1) for n in range(50)], EDGE_SCHEMA)
        )


@pytest.mark.parametrize("task_edges", [0, 12, 200_000])
def test_linkage_with_many_ties_is_exact_on_every_code_path(
    spark, monkeypatch, task_edges
):
    monkeypatch.setattr(linkage, "TASK_EDGES", task_edges)
    rng = random.Random(task_edges)
    ids = rng.sample(range(1000), 200)
    scores, expected = {}, set()
    for start in range(0, len(ids), 8):
        group = sorted(ids[start : start + 8])
        score_levels = [100_000, 500_000, 600_000, 900_000, 900_000, 1_000_000]
        group_scores = {
            pair: rng.choice(score_levels)
            for pair in combinations(group, 2)
            if rng.random() < 0.6
        }
        scores |= group_scores
        for cluster in brute_force.average_linkage(group, group_scores):
            expected |= {
                (node, cluster[0], len(cluster)) for node in cluster if len(cluster) > 1
            }
    cluster_edges_df = linkage.average_linkage(
        create_weighted_edges(spark, scores), 0.5
    )
    actual_df = aggregate_edges(cluster_edges_df, "anchor_id", "size").select(
        "rec_no", "anchor_id", "size"
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def collect_clusters(spark, scores):
    cluster_edges_df = linkage.average_linkage(
        create_weighted_edges(spark, scores), 0.5
    )
    members_df = (
        aggregate_edges(cluster_edges_df, "anchor_id")
        .groupBy("anchor_id")
        .agg(collect_list("rec_no"))
    )
    return sorted(sorted(nodes) for _, nodes in members_df.collect())


def brute_force_clusters(scores):
    clusters = brute_force.average_linkage(
        sorted({node for pair in scores for node in pair}), scores
    )
    return sorted(cluster for cluster in clusters if len(cluster) > 1)


def capture_size_estimates(monkeypatch, module):
    """Record the optimizer's size estimate for the edges at each of a module's contraction passes."""
    original_contract = module._contract
    estimates = []

    def contract_spy(edges_df, *args):
        estimates.append(
            int(
                str(
                    edges_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
                )
            )
        )
        return original_contract(edges_df, *args)

    monkeypatch.setattr(module, "_contract", contract_spy)
    return estimates


@pytest.mark.parametrize("part_ends, most_passes", [(linkage.PART_ENDS, 1), (20, 3)])
def test_chain_with_tied_scores_takes_at_most_one_pass_per_partition(
    spark, monkeypatch, part_ends, most_passes
):
    monkeypatch.setattr(linkage, "TASK_EDGES", 0)
    monkeypatch.setattr(linkage, "PART_ENDS", part_ends)
    estimates = capture_size_estimates(monkeypatch, linkage)
    scores = {(node, node + 1): 900_000 for node in range(23)}
    assert collect_clusters(spark, scores) == brute_force_clusters(scores)
    assert len(estimates) <= most_passes and max(estimates) < 100_000


def test_partitioned_linkage_with_high_degree_nodes_matches_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(linkage, "TASK_EDGES", 12)
    monkeypatch.setattr(linkage, "PART_ENDS", 6)
    rng, scores = random.Random(5), {}
    for start in range(0, 48, 8):
        pairs = [
            pair
            for pair in combinations(range(start, start + 8), 2)
            if rng.random() < 0.75
        ]
        scores |= {
            pair: rng.choice([400_000, 700_000, 900_000, 900_000]) for pair in pairs
        }
    assert collect_clusters(spark, scores) == brute_force_clusters(scores)


def test_large_dense_component_skips_contraction(spark, monkeypatch):
    monkeypatch.setattr(linkage, "TASK_EDGES", 0)
    monkeypatch.delattr(linkage, "_contract")
    scores = {(a, b): 950_000 for a, b in combinations(range(30), 2) if (a + b) % 10}
    assert brute_force.average_linkage(range(30), scores) == [list(range(30))]
    cluster_edges_df = linkage.average_linkage(
        create_weighted_edges(spark, scores), 0.5
    )
    assert to_multiset(
        cluster_edges_df.groupBy("anchor_id", "size").count()
    ) == to_multiset([(0, 30, len(scores))])


@pytest.mark.parametrize(
    "seed, changed",
    [(1, {}), (2, {}), (3, {"bias": 4.0}), (4, {"miss_birth_date": 1.5})],
)
def test_collapsing_exact_duplicates_matches_record_level_clustering(
    spark, seed, changed
):
    model = replace(MODEL, weights=WEIGHTS | changed)
    rows = brute_force.generate_overlapping_records(45, seed)
    rows += [(2000 - i, *row[1:]) for i, row in enumerate(rows[:10] * 2)]
    records_df = people(spark, rows)
    scored_pairs = score_pairs(
        generate_record_pairs(records_df, model), model
    ).collect()
    scores = {(row.left_id, row.right_id): row.millionths for row in scored_pairs}

    expected = []
    for cluster in brute_force.average_linkage([row[0] for row in rows], scores):
        for node in cluster:
            node_scores = [
                scores.get((min(node, n), max(node, n)), 0) / 1e6
                for n in cluster
                if n != node
            ]
            confidence = (
                (sum(node_scores) / len(node_scores), min(node_scores))
                if node_scores
                else (None, None)
            )
            expected.append((node, cluster[0], len(cluster), *confidence))
    resolution = Resolution(records_df, model)
    assert to_multiset(resolution.clusters()) == to_multiset(expected)

    component_ids = brute_force.components(
        [pair for pair, score in scores.items() if score > 500_000]
    )
    assert to_multiset(resolution.components()) == to_multiset(
        (row[0], component_ids.get(row[0], row[0])) for row in rows
    )


@pytest.mark.parametrize("task_edges", [0, linkage.TASK_EDGES])
def test_cannot_link_edge_splits_dense_component(spark, monkeypatch, task_edges):
    monkeypatch.setattr(linkage, "TASK_EDGES", task_edges)
    scores = dict.fromkeys(combinations(range(20), 2), 990_000) | {
        (3, 17): linkage.CANNOT_LINK
    }
    assert collect_clusters(spark, scores) == [
        [node for node in range(20) if node != 17]
    ]


@pytest.mark.parametrize(
    "seed, changed", [(1, {}), (2, {}), (3, {"miss_birth_date": 1.5})]
)
def test_labels_override_model_scores_even_for_exact_duplicates(
    spark, tmp_path, seed, changed
):
    model = replace(MODEL, weights=WEIGHTS | changed)
    rng = random.Random(seed)
    rows = brute_force.generate_overlapping_records(40, seed)
    rows += [(2000 - i, *row[1:]) for i, row in enumerate(rows[:8] * 3)]
    records_df = people(spark, rows)
    ids = sorted(row[0] for row in rows)
    scored_pairs = score_pairs(
        generate_record_pairs(records_df, model), model
    ).collect()
    scores = {(row.left_id, row.right_id): row.millionths for row in scored_pairs}
    distinct_pairs = rng.sample(
        sorted(pair for pair in scores if scores[pair] > 900_000), 8
    )
    match_pairs = rng.sample(
        [pair for pair in combinations(ids, 2) if pair not in distinct_pairs], 8
    )
    scores |= dict.fromkeys(match_pairs, 1_000_000) | dict.fromkeys(
        distinct_pairs, linkage.CANNOT_LINK
    )

    def count_unmet_matches(node, cluster):
        return sum(
            node in pair and not set(pair) <= set(cluster) for pair in match_pairs
        )

    expected = [
        (node, cluster[0], len(cluster), count_unmet_matches(node, cluster))
        for cluster in brute_force.average_linkage(ids, scores)
        for node in cluster
    ]
    superseded_pairs = [pair[::-1] for pair in distinct_pairs]
    unknown_id_pairs = [(ids[0], 5000)]
    labels_df = create_pair_labels(
        spark, match_pairs * 2 + superseded_pairs + unknown_id_pairs, distinct_pairs
    )
    assert to_multiset(
        store_final_anchors(records_df, labels_df, model, str(tmp_path))
    ) == to_multiset(expected)


def test_no_pair_is_scored_twice(spark, monkeypatch):
    calls = []

    def score_pairs_spy(pairs_df, model):
        calls.append(to_multiset(pairs_df.select("left_id", "right_id")))
        return score_pairs(pairs_df, model)

    for module in ("pairs", "clustering"):
        monkeypatch.setattr(
            f"rollmatch.operators.{module}.score_pairs", score_pairs_spy
        )
    Resolution(
        people(spark, brute_force.generate_overlapping_records(45, 1)), MODEL
    ).clusters()
    first, second = calls
    assert first and second and max((first + second).values()) == 1


def test_large_exact_duplicate_group_is_not_expanded_into_pairs(spark):
    record = (
        people(spark, [(0, "zula bretelo", "1/1/2011", "f", "florusa")])
        .first()
        .asDict()
    )
    values = {
        name: lit(value).cast("string")
        for name, value in record.items()
        if name != "rec_no"
    }
    duplicates_df = spark.range(300_000).toDF("rec_no").withColumns(values)
    clusters = (
        Resolution(duplicates_df, MODEL)
        .members()
        .groupBy("anchor_id", "cluster_size", "score")
    )
    assert to_multiset(clusters.count()) == to_multiset(
        [(0, 300_000, 0.997527, 300_000)]
    )


def test_rerun_overwrites_stored_cluster_members(spark, tmp_path):
    field_values = ("zula", "1/1/2011", "f", "florusa")
    for ids in ([1, 2], [3, 4, 5]):
        resolution = Resolution(
            people(spark, [(rec_no, *field_values) for rec_no in ids]), MODEL
        )
        store_cluster_members(resolution, str(tmp_path))
    stored_df = StoredTable(spark, f"{tmp_path}/cluster_members").read()
    assert to_multiset(stored_df.select("rec_no", "anchor_id")) == to_multiset(
        [(3, 3), (4, 3), (5, 3)]
    )
