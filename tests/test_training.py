"""Tests for model training, held-out accuracy, and the labelling and deduplication jobs."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollmatch.model import Field
from rollmatch.operators import mixture
from rollmatch.operators.labels import build_training_pairs
from rollmatch.queries import labelling, matching
from rollmatch.queries.common_sql import with_ctes
from rollmatch.queries.training_sql import RULE_COSTS, RULE_COVERAGE
from rollmatch.sources.dataset import Dataset
from rollmatch.sources.tables import StoredTable
from tests.support import FIELDS, MODEL, to_multiset, table


@pytest.fixture(scope="module")
def judged(medium_sql):
    """Map each training pair's IDs to its label, name distance and saved probability ``p``."""
    rows = medium_sql.sql(
        with_ctes("SELECT left_id, right_id, is_match, d_nome, p FROM judged")
    )
    return {row[:2]: row[2:] for row in rows.fetchall()}


@pytest.fixture(scope="module")
def rule_facts(medium_sql):
    """Return each candidate blocking rule's exact cost and the labelled matches it covers."""
    costs = {(a, b): cost for a, b, cost in medium_sql.sql(RULE_COSTS).fetchall()}
    coverage = {rule: set() for rule in costs}
    for a, b, left_id, right_id in medium_sql.sql(RULE_COVERAGE).fetchall():
        coverage[a, b].add((left_id, right_id))
    return costs, coverage


def test_wide_unsupervised_model_scores_match_for_local_and_spark_aggregation(
    spark, small_dir, monkeypatch
):
    extra_fields = tuple(
        Field(name, has_missing=True) for name in ("p_name", "address", "cep", "bairro")
    )
    inputs = Dataset(spark, small_dir).register(), replace(
        MODEL, fields=FIELDS + extra_fields
    )
    monkeypatch.setattr(mixture, "ITERATIONS", 4)
    expected = to_multiset(mixture.compute_unsupervised_scores(*inputs))
    monkeypatch.setattr(mixture, "LOCAL_PATTERNS", 0)
    assert to_multiset(mixture.compute_unsupervised_scores(*inputs)) == expected


def test_initial_run_finds_labelled_duplicates(spark, medium_dir, medium_sql, judged):
    report = matching.train_then_deduplicate(spark, medium_dir).collect()
    anchors, members = ({row[side] for row in report} for side in (0, 1))
    assert not anchors & members and len(members) == len(report)
    assert all(
        0.7 < row.score <= 1 and row.matricula != row.anchor_matricula for row in report
    )
    assert np.mean([judged[row[:2]][0] for row in report if row[:2] in judged]) >= 0.75
    matricula_by_id = dict(
        medium_sql.sql("SELECT rec_no, lower(matricula) FROM enrolments").fetchall()
    )
    renumbered = [
        (a, b)
        for (a, b), values in judged.items()
        if values[0] and matricula_by_id[a] != matricula_by_id[b]
    ]
    assert (
        np.mean([bool(set(pair) & (anchors | members)) for pair in renumbered]) >= 0.7
    )


def test_next_round_selects_most_uncertain_unlabelled_pairs(
    spark, medium_dir, medium_sql
):
    rows = labelling.next_labelling_round(spark, medium_dir).collect()
    expected_sql = (
        "SELECT left_id, right_id, answer FROM candidates NATURAL LEFT JOIN standing"
    )
    expected = medium_sql.sql(with_ctes(expected_sql)).fetchall()
    assert to_multiset((*row[:2], row.answer) for row in rows) == to_multiset(expected)
    unlabelled = sorted(
        (abs(row.probability - 0.5), *row[:2]) for row in rows if not row.answer
    )
    assert {row[:2] for row in rows if row.ask} == {
        entry[1:] for entry in unlabelled[:100]
    }
    labelled = [row for row in rows if row.answer in ("match", "distinct")]
    assert (
        np.mean(
            [(row.probability > 0.5) == (row.answer == "match") for row in labelled]
        )
        >= 0.8
    )


def test_active_learning_generalises_to_held_out_pairs(spark, medium_dir, judged):
    rows = labelling.active_labelling_session(spark, medium_dir).collect()
    labels = [row.answer for row in rows if row.answer]
    assert 400 <= len(labels) - labels.count("unsure") < 500
    assert labels.count("unsure") < 0.3 * len(labels)
    held_out = [row for row in rows if not row.answer and row[:2] in judged]
    assert (
        np.mean([(row.probability > 0.5) == judged[row[:2]][0] for row in held_out])
        >= 0.9
    )


def test_active_learning_report_meets_precision_and_recall_targets(
    spark, medium_dir, medium_sql, judged, tmp_path, monkeypatch
):
    monkeypatch.setattr(matching, "scratch_folder", lambda _: str(tmp_path))
    report = matching.label_train_and_deduplicate(spark, medium_dir).collect()
    queried_pairs = to_multiset(
        StoredTable(spark, f"{tmp_path}/answers").read().select("left_id", "right_id")
    )
    held_out = {
        pair: values[0] for pair, values in judged.items() if pair not in queried_pairs
    }
    assert np.mean([held_out[row[:2]] for row in report if row[:2] in held_out]) >= 0.75
    matricula_by_id = dict(
        medium_sql.sql("SELECT rec_no, lower(matricula) FROM enrolments").fetchall()
    )
    renumbered = [
        (a, b)
        for (a, b), is_match in held_out.items()
        if is_match and matricula_by_id[a] != matricula_by_id[b]
    ]
    reported_ids = {rec_no for row in report for rec_no in row[:2]}
    assert (
        np.mean([bool(reported_ids.intersection(pair)) for pair in renumbered]) >= 0.7
    )
