"""Tests that a pair is generated once but counted for every blocking rule that covers it."""

from rollmatch.operators.blocking_analysis import rule_contribution
from tests.support import MODEL, to_multiset, count_shuffled_rows


def test_identical_blocks_are_joined_once_and_counted_per_rule(spark):
    # Synthetic pupils, each with two records whose names differ by a trailing space.
    records = spark.range(200).selectExpr(
        "id rec_no",
        "concat(md5(string(id div 2)), ' de la zula', repeat(' ', int(id % 2))) nome",
        "'1/2/2010' birth_date",
        "'f' sexo",
        "sha1(string(id div 2)) m_name",
    )
    counts = rule_contribution(records, MODEL)
    assert count_shuffled_rows(counts) < 450
    assert to_multiset(counts) == to_multiset(
        (rule.rule_id, 100, 0, 100, 0) for rule in MODEL.rules
    )
