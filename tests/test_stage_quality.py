"""Tests that evaluating resolution stages joins only labelled records, not the whole register."""

from rollmatch.operators.clustering import Resolution
from rollmatch.operators.evaluation import evaluate_stages
from tests.support import (
    MODEL,
    create_pair_labels,
    to_multiset,
    count_shuffled_rows,
    settings,
)


def test_unlabelled_records_are_not_joined_to_pairs(spark):
    # Synthetic pupils with hashes as names; each has two records.
    records = spark.range(1_000).selectExpr(
        "id rec_no",
        "md5(string(id div 2)) nome",
        "'1/2/2010' birth_date",
        "'f' sexo",
        "sha1(string(id div 2)) m_name",
    )
    pairs = create_pair_labels(spark, [(0, 1), (2, 4), (8, 5_000)], [(6, 7)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        metrics = evaluate_stages(pairs, Resolution(records, MODEL))
        assert count_shuffled_rows(metrics) < 100
    stages = ["candidates", "links", "components", "clusters"]
    assert to_multiset(metrics.select("stage", "tp", "fp", "fn")) == to_multiset(
        (s, 1, 1, 1) for s in stages
    )
