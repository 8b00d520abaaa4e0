"""Tests that both merge paths build the same golden record and normal clusters shuffle once."""

import pytest

from rollmatch.enrolment import compared_field
from rollmatch.operators.pupils import build_golden_records
from tests.support import to_multiset, count_shuffled_rows


@pytest.mark.parametrize("n_crowded", [0, 3_000])
def test_records_are_shuffled_once_and_large_clusters_are_preaggregated(
    spark, n_crowded
):
    clusters = spark.range(300 + n_crowded).selectExpr(
        "id rec_no",
        "least(id div 3 * 3, 300) anchor_id",
        "if(id % 3 = 2, 'rare', 'usual') nome",
        "get(array('older', 'newer'), int(id % 3)) m_name",
    )
    merged = build_golden_records(
        clusters, [compared_field("nome"), compared_field("m_name")]
    )
    assert count_shuffled_rows(merged) < 330
    sizes = dict.fromkeys(range(0, 300, 3), 3) | {300: n_crowded}
    assert to_multiset(merged) == to_multiset(
        (n, size, "usual", "newer") for n, size in sizes.items() if size
    )
