"""End-to-end tests for jobs that learn a model or blocking rules and report duplicates."""

import numpy as np
import pytest
from rollmatch.operators.labels import TooFewLabels
from rollmatch.queries import matching
from rollmatch.queries.common_sql import with_ctes
from rollmatch.queries.matching_sql import covered_pairs_sql
from tests.support import assert_same_as_sql, to_multiset


def test_initial_run_without_labels_raises(spark, empty_dir):
    with pytest.raises(TooFewLabels):
        matching.label_train_and_report(spark, empty_dir)


def test_relearned_rules_use_similarity_and_match_reference_report(
    spark, odd_dir, odd_sql
):
    def fetch_row_set(query):
        return set(odd_sql.sql(with_ctes(query)).fetchall())

    report_df = matching.relearn_blocking_then_deduplicate(spark, odd_dir)
    ((rules,),) = to_multiset(report_df.select("rules"))
    candidates_sql = f"SELECT * FROM ({covered_pairs_sql(rules)})"
    expected_sql = with_ctes(
        "SELECT anchor_id, rec_no, score FROM reported", candidates=candidates_sql
    )
    assert_same_as_sql(report_df.drop("rules"), odd_sql, expected_sql)

    matches = fetch_row_set(
        "SELECT left_id, right_id FROM training WHERE answer = 'match'"
    )
    covered_pairs = fetch_row_set(candidates_sql)
    assert len(covered_pairs & matches) >= 0.9 * len(matches)
    non_cosine_coverage = [
        fetch_row_set(covered_pairs_sql([rule]))
        for rule in rules
        if "cosine" not in rule
    ]
    assert (covered_pairs & matches).difference(*non_cosine_coverage)
    predicates_sql = "FROM rule_predicates UNION BY NAME FROM similarity_predicates"
    for predicate in fetch_row_set(
        f"SELECT field || ':' || kind FROM ({predicates_sql})"
    ):
        predicate_pairs = fetch_row_set(covered_pairs_sql(predicate))
        assert len(predicate_pairs & matches) < 0.9 * len(matches) or len(
            covered_pairs
        ) <= 2 * len(predicate_pairs)


def test_relearning_from_empty_tables_returns_empty_report(spark, empty_dir):
    report_df = matching.relearn_blocking_then_deduplicate(spark, empty_dir)
    assert report_df.isEmpty() and report_df.dtypes[-1] == ("rules", "array<string>")
