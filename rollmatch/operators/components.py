"""Connected components by randomized graph contraction.

In each pass, every node picks the node with the lowest hash in its closed neighbourhood as its
leader, and edges are remapped to those leaders. Reseeding the hash on each pass shrinks any graph,
including long chains, by a constant factor in expectation (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). Once the edge count is small enough, a single task finishes
with union-find.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    when,
    xxhash64,
)

from rollmatch.functions.arithmetic import ordered_id_pair
from rollmatch.in_task import to_arrow_batches, iter_rows, register_pickle_by_value
from rollmatch.operators.joins import join_pair_records, with_group_aggregates
from rollmatch.session import measure, store

register_pickle_by_value(__name__)

REMAINDER_EDGES = 100_000
MAX_PASSES = 100

_LABEL_COLUMNS = ["rec_no", "component_id", "n_nodes"]


class ComponentsNotConvergedError(RuntimeError):
    """Raised when contraction exceeds ``MAX_PASSES``. Partial labels are never returned."""


def symmetrize_edges(edges: DataFrame, *carried: str) -> DataFrame:
    """Emit each edge in both directions as ``rec_no``, ``other_id`` and the ``carried`` columns."""
    stack_expr = "stack(2, left_id, right_id, right_id, left_id) AS (rec_no, other_id)"
    return edges.select(expr(stack_expr), *carried)


def remap_ids(df: DataFrame, column: str, id_mapping: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` using an (old, new) mapping table. Unmapped ids are unchanged."""
    joined = df.join(
        id_mapping.toDF("_old", "_new"), col(column) == col("_old"), "left"
    )
    return joined.withColumn(column, coalesce("_new", column)).drop("_old", "_new")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node_hash, neighbour_hash = (
        xxhash64(lit(seed), name) for name in ("rec_no", "other_id")
    )
    leader = when(node_hash <= F.min(neighbour_hash), col("rec_no")).otherwise(
        min_by("other_id", neighbour_hash)
    )
    return symmetrize_edges(edges).groupBy("rec_no").agg(leader.alias("leader"))


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        join_pair_records(edges, leaders)
        .select(*ordered_id_pair("left_leader", "right_leader"))
        .where("left_id != right_id")
        .distinct()
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for left, right in iter_rows(batches):
        min_root, max_root = sorted((find_root(left), find_root(right)))
        parent[max_root] = min_root
    sizes = Counter(map(find_root, parent))
    return to_arrow_batches(
        ((node, find_root(node), sizes[find_root(node)]) for node in parent),
        _LABEL_COLUMNS,
    )


def connected_components(
    edges: DataFrame, edge_count_bound: int | None = None
) -> DataFrame:
    """Label each node of a (``left_id``, ``right_id``) edge list with its connected component.

    Returns ``rec_no``, ``component_id`` (the component's minimum id) and the component's
    ``n_nodes``. ``edge_count_bound`` is an upper bound on the number of edges, if already known.
    """
    edges = edges.select("left_id", "right_id")
    if edge_count_bound is None or edge_count_bound > REMAINDER_EDGES:
        edges, (edge_count_bound,) = measure(edges, count("*"), keep=store)
    leader_mappings = []
    while edge_count_bound > REMAINDER_EDGES:
        if len(leader_mappings) == MAX_PASSES:
            raise ComponentsNotConvergedError(
                f"components are still merging after {MAX_PASSES} passes"
            )
        leader_mappings.append(store(_select_leaders(edges, len(leader_mappings))))
        edges, (edge_count_bound,) = measure(
            _contract(edges, leader_mappings[-1]), count("*"), keep=store
        )

    schema = ", ".join(f"{name} bigint" for name in _LABEL_COLUMNS)
    contracted_labels = edges.repartition(1).mapInArrow(_union_find, schema)
    if not leader_mappings:
        return contracted_labels
    leaders = contracted_labels.drop("n_nodes")
    for mapping in reversed(leader_mappings):
        leaders = store(remap_ids(mapping, "leader", leaders))
    component_aggs = [
        F.min("rec_no").alias("component_id"),
        count("*").alias("n_nodes"),
    ]
    return with_group_aggregates(leaders, ["leader"], *component_aggs).select(
        _LABEL_COLUMNS
    )
