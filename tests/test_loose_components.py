"""Tests that all low-scoring pairs in loosely linked components are found with little shuffling."""

from rollmatch.operators.clustering import Resolution
from tests.support import MODEL, to_multiset, count_shuffled_rows


def test_chain_is_shuffled_once_regardless_of_shared_block_count(spark):
    # Synthetic chains of three records: the middle name is similar to both ends, which are dissimilar.
    records = spark.range(60).selectExpr(
        "id rec_no",
        "concat('aa bb cc dd ', lpad(repeat('y', int(id % 3 * 4)), 8, 'x')) nome",
        "'' birth_date",
        "string(id div 3) sexo",
        "md5(string(id div 3)) m_name",
    )
    edges = (
        Resolution(records, MODEL)
        ._loose_edges()
        .select("component_id", "left_id", "right_id")
    )
    assert count_shuffled_rows(edges) <= 60
    edge_offsets = [(0, 1), (0, 2), (1, 2)]
    assert to_multiset(edges) == to_multiset(
        (n, n + a, n + b) for n in range(0, 60, 3) for a, b in edge_offsets
    )
