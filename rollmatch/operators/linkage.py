"""Exact average-linkage clustering of a sparse graph, in which missing edges count as 0.

The result is equivalent to repeatedly merging the two clusters with the highest mean probability
while it exceeds the threshold, breaking ties by lowest id. Average linkage is reducible: a merged
cluster is never more similar to a third cluster than the closer of its two parts was. Mutual
nearest neighbours can therefore be merged at any time (Sumengen et al., "Scaling Hierarchical
Agglomerative Clustering to Billion-sized Datasets", 2021). Components within a size limit are
clustered in a single task.

Larger components are split into bounded partitions and contracted iteratively until they
disconnect or become small enough. Each partition performs every merge that no cross-partition edge
can outrank (Dhulipala et al., "TeraHAC", 2023). Nodes are range-partitioned by their best edge,
which co-locates mutual nearest neighbours as well as chains in which each merge depends on the
previous one.

A ``CANNOT_LINK`` edge prevents the clusters of its endpoints from ever merging. It acts as a mean
of negative infinity, so the properties above still hold.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    struct,
    when,
)

from rollmatch.functions.arithmetic import WIDE_INTEGER_TYPE
from rollmatch.functions.features import MILLION, to_millionths
from rollmatch.in_task import to_arrow_batches, iter_rows, register_pickle_by_value
from rollmatch.operators.components import (
    symmetrize_edges,
    connected_components,
    remap_ids,
)
from rollmatch.operators.joins import (
    join_pair_records,
    broadcast_if_small,
    join_lookup,
    prefix_columns,
    with_group_aggregates,
)
from rollmatch.session import materialize, measure, store

register_pickle_by_value(__name__)

# A dense component with this many edges takes a Python worker about 15 seconds and 300 MB.
TASK_EDGES = 500_000
# Target edge endpoints per partition of a larger component. Higher-degree nodes (hubs) are excluded.
PART_ENDS = 500_000

CANNOT_LINK = -1

_ENDPOINT_COLUMNS = ["left_id", "right_id", "left_copies", "right_copies"]
EDGE_COLUMNS = [*_ENDPOINT_COLUMNS, "millionths"]
# For an edge between merged nodes, ``total`` is the sum of ``millionths`` over its record pairs.
_SUMMED_EDGE_COLUMNS = ["component_id", *_ENDPOINT_COLUMNS, "total"]


def _cluster_component(
    edges: Iterable[tuple], cutoff: int, local_nodes: set[int] | None = None
) -> tuple[dict[int, int], dict[int, int]]:
    """Cluster summed edges and return the node-to-anchor and anchor-to-size mappings.

    If ``local_nodes`` is given, only those nodes have all their edges in ``edges``. Merges are
    deferred for all other nodes, and for any cluster whose best edge leads to a deferred one.
    """
    sizes: dict[int, int] = {}
    totals: dict[int, dict[int, int]] = defaultdict(dict)
    for left, right, left_size, right_size, total in edges:
        sizes[left], sizes[right] = left_size, right_size
        totals[left][right] = totals[right][left] = int(total)
    heap: list[tuple] = []

    def push_candidate(low: int, high: int) -> None:
        total = totals[low][high]
        n_pairs = sizes[low] * sizes[high]
        if total > cutoff * n_pairs:
            # 192 fractional bits are enough to distinguish any two different means.
            heapq.heappush(heap, (-((total << 192) // n_pairs), low, high, n_pairs))

    for node, neighbours in totals.items():
        for neighbour in neighbours:
            if node < neighbour:
                push_candidate(node, neighbour)

    anchors = {node: node for node in sorted(sizes)}
    deferred = set() if local_nodes is None else sizes.keys() - local_nodes
    while heap:
        _, low, high, n_pairs = heapq.heappop(heap)
        is_stale = sizes.get(low, 0) * sizes.get(high, 0) != n_pairs
        if is_stale:
            continue
        if low in deferred or high in deferred:
            deferred.update((low, high))
            continue
        anchors[high] = low
        sizes[low] += sizes.pop(high)
        for neighbour, total in totals.pop(high).items():
            del totals[neighbour][high]
            if neighbour != low:
                low_total = totals[low].get(neighbour, 0)
                merged_total = (
                    CANNOT_LINK if low_total < 0 or total < 0 else low_total + total
                )
                totals[low][neighbour] = totals[neighbour][low] = merged_total
        for neighbour in totals[low]:
            push_candidate(min(low, neighbour), max(low, neighbour))
    for node, parent in anchors.items():
        anchors[node] = anchors[parent]
    return anchors, sizes


def _assign_anchors(summed_edges: list[tuple], cutoff: int) -> Iterable[tuple]:
    return _cluster_component(summed_edges, cutoff)[0].items()


def _intra_cluster_edges(edges: list[tuple], cutoff: int) -> Iterator[tuple]:
    summed_edges = (
        (left, right, n, m, n * m * millionths)
        for left, right, n, m, millionths in edges
    )
    anchors, sizes = _cluster_component(summed_edges, cutoff)
    for left, right, *rest in edges:
        if anchors[left] == anchors[right]:
            yield left, right, *rest, anchors[left], sizes[anchors[left]]


def _apply_per_component(
    edges: DataFrame, func: Callable[[list[tuple]], Iterable[tuple]], columns: list[str]
) -> DataFrame:
    """Apply ``func`` to each component's edges.

    Unlike a grouped UDF, this processes many components per Arrow batch.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        components = groupby(iter_rows(batches), key=itemgetter(0))
        results = (func([row[1:] for row in rows]) for _, rows in components)
        return to_arrow_batches(chain.from_iterable(results), columns)

    return (
        edges.repartition("component_id")
        .sortWithinPartitions("component_id")
        .mapInArrow(process_batches, ", ".join(f"{name} bigint" for name in columns))
    )


def _pair_count() -> Column:
    return col("left_copies").cast(WIDE_INTEGER_TYPE) * col("right_copies")


def _is_link(cutoff: int) -> Column:
    return col("total") > _pair_count() * cutoff


def _find_best_edges(edges: DataFrame) -> DataFrame:
    """Return the ``rank`` of each node's best edge, flagging hubs too large for one partition.

    Each mean is split into integer and fractional millionths so rounding cannot hide a difference.
    """
    rank = struct(
        -call_function("div", col("total"), _pair_count()),
        -(col("total") % _pair_count()).cast("double") / _pair_count(),
        "left_id",
        "right_id",
        (col("left_copies") + col("right_copies")).alias("joint"),
    )
    return (
        symmetrize_edges(edges.withColumn("rank", rank), "component_id", "rank")
        .groupBy("component_id", "rec_no")
        .agg(F.min("rank").alias("rank"), (count("*") > PART_ENDS).alias("is_hub"))
    )


def _merge_partition(
    batches: Iterator[pa.RecordBatch], cutoff: int
) -> Iterator[pa.RecordBatch]:
    local_nodes: set[int] = set()

    def iter_edges() -> Iterator[tuple]:
        for node, *edge in iter_rows(batches):
            local_nodes.add(node)
            yield edge

    anchors, sizes = _cluster_component(iter_edges(), cutoff, local_nodes)
    merge_targets = {anchor for node, anchor in anchors.items() if node != anchor}
    merges = (
        (node, anchor, sizes[anchor])
        for node, anchor in anchors.items()
        if anchor in merge_targets
    )
    return to_arrow_batches(merges, ["rec_no", "anchor_id", "joint"])


def _find_safe_merges(edges: DataFrame, n_edges: int, cutoff: int) -> DataFrame:
    """Return the nodes merged in one iteration, with their new anchor and cluster size."""
    best_edges = store(_find_best_edges(edges))
    partition_merges = (
        symmetrize_edges(edges, *_ENDPOINT_COLUMNS, "total")
        .join(best_edges.where("NOT is_hub"), "rec_no")
        .repartitionByRange(
            max(math.ceil(2 * n_edges / PART_ENDS), 1), "component_id", "rank"
        )
        .select("rec_no", *_ENDPOINT_COLUMNS, "total")
        .mapInArrow(
            partial(_merge_partition, cutoff=cutoff),
            "rec_no bigint, anchor_id bigint, joint bigint",
        )
    )
    hub_merges = (
        best_edges.groupBy("rank")
        .agg(expr("count(*) = 2 AND bool_or(is_hub) AS is_due"))
        .where("is_due")
        .selectExpr(
            "explode(array(rank.left_id, rank.right_id))", "rank.left_id", "rank.joint"
        )
    )
    return store(partition_merges.union(hub_merges))


def _contract(edges: DataFrame, merges: DataFrame, cutoff: int) -> DataFrame:
    """Contract merged nodes, recompute connected components and drop edges between components."""
    endpoints = []
    for side in ("left", "right"):
        edges = edges.join(prefix_columns(merges, side), f"{side}_id", "left")
        node_id = coalesce(f"{side}_anchor_id", f"{side}_id").alias("id")
        endpoints.append(
            struct(node_id, coalesce(f"{side}_joint", f"{side}_copies").alias("copies"))
        )
    low = least(*endpoints)
    high = greatest(*endpoints)
    contracted = store(
        edges.where(low.id != high.id)
        .groupBy(
            low.id.alias("left_id"),
            high.id.alias("right_id"),
            low.copies.alias("left_copies"),
            high.copies.alias("right_copies"),
        )
        .agg(
            when(F.min("total") < 0, CANNOT_LINK)
            .otherwise(F.sum("total"))
            .alias("total")
        )
    )
    components = connected_components(contracted.where(_is_link(cutoff))).drop(
        "n_nodes"
    )
    return (
        join_pair_records(contracted, components)
        .where(col("left_component_id") == col("right_component_id"))
        .withColumnRenamed("left_component_id", "component_id")
        .select(_SUMMED_EDGE_COLUMNS)
    )


def _with_linkage_strategy(edges: DataFrame, cutoff: int) -> DataFrame:
    """Add a ``route`` column with the clustering strategy for each edge's component.

    The strategy is ``whole`` if the component is guaranteed to form one cluster, ``task`` if it
    fits in a single task, and ``joins`` otherwise.

    A component forms one cluster if every cut has a mean above the threshold. This holds for a
    clique. It also holds if each node's mean with the whole component exceeds the midpoint between
    the threshold and 1, since a cut can concentrate a node's deficit on no less than half of the
    component. It never holds if the component has a cannot-link edge.
    """
    node_copies = expr("if(rec_no = left_id, left_copies, right_copies)")
    nodes = (
        symmetrize_edges(
            edges.withColumn("is_link", _is_link(cutoff)),
            *_SUMMED_EDGE_COLUMNS,
            "is_link",
        )
        .groupBy("component_id", "rec_no", node_copies.alias("copies"))
        .agg(
            count("*").alias("n_edges"),
            count_if("is_link").alias("n_links"),
            F.sum("total").cast("double").alias("total"),
            (F.min("total") < 0).alias("has_bar"),
        )
    )
    total_per_record = col("total") / col("copies") + col("copies") * MILLION
    min_mean = F.min(total_per_record) / F.sum("copies")
    is_clique = F.min("n_links") == count("*") - 1
    is_dense = (min_mean > (cutoff + MILLION) / 2 + 1) & ~bool_or("has_bar")
    strategy = (
        when(is_clique | is_dense, "whole")
        .when(F.sum("n_edges") <= 2 * TASK_EDGES, "task")
        .otherwise("joins")
    )
    return join_lookup(
        edges,
        nodes.groupBy("component_id").agg(strategy.alias("route")),
        ["component_id"],
    )


def _cluster_with_joins(edges: DataFrame, cutoff: int) -> DataFrame:
    """Cluster components too large for a single task and return their intra-cluster edges."""
    endpoints_expr = (
        "stack(2, left_id, left_copies, right_id, right_copies) AS (rec_no, weight)"
    )
    nodes = (
        edges.selectExpr(endpoints_expr)
        .distinct()
        .withColumn("anchor_id", col("rec_no"))
    )
    summed_edges = edges.withColumn("total", _pair_count() * col("millionths")).select(
        _SUMMED_EDGE_COLUMNS
    )
    assign_anchors = partial(_assign_anchors, cutoff=cutoff)
    n_large = None
    # Each iteration merges at least the best edge of every large component, so the loop terminates.
    while n_large != 0:
        routed_edges, (n_large,) = measure(
            _with_linkage_strategy(summed_edges, cutoff),
            count_if(col("route") == "joins"),
            keep=store,
        )
        single_cluster_edges, small_edges, large_edges = (
            routed_edges.where(col("route") == strategy).select(_SUMMED_EDGE_COLUMNS)
            for strategy in ("whole", "task", "joins")
        )
        id_mapping = _apply_per_component(
            small_edges, assign_anchors, ["rec_no", "anchor_id"]
        ).union(
            symmetrize_edges(single_cluster_edges, "component_id")
            .drop("other_id")
            .distinct()
        )
        if n_large:
            merges = _find_safe_merges(large_edges, n_large, cutoff)
            id_mapping = id_mapping.union(merges.drop("joint"))
            summed_edges = store(_contract(large_edges, merges, cutoff))
        nodes = store(remap_ids(nodes, "anchor_id", id_mapping))

    nodes_with_size = with_group_aggregates(
        nodes, ["anchor_id"], F.sum("weight").alias("size")
    )
    cluster_edges = join_pair_records(edges, nodes_with_size).where(
        "left_anchor_id = right_anchor_id"
    )
    return cluster_edges.selectExpr(
        *EDGE_COLUMNS, "left_anchor_id AS anchor_id", "left_size AS size"
    )


def average_linkage(
    edges: DataFrame, threshold: float, max_nodes: int | None = None
) -> DataFrame:
    """Return intra-cluster edges with their cluster's minimum id (``anchor_id``) and ``size``.

    ``edges`` must have ``component_id``, ``left_id < right_id``, each endpoint's record count in
    ``left_copies`` and ``right_copies``, and the probability or ``CANNOT_LINK`` in ``millionths``.
    ``max_nodes`` is an optional upper bound on the number of nodes per component.
    """
    cutoff = to_millionths(threshold)
    edges = edges.select("component_id", *EDGE_COLUMNS)

    def cluster_in_tasks(df: DataFrame) -> DataFrame:
        func = partial(_intra_cluster_edges, cutoff=cutoff)
        return _apply_per_component(df, func, [*EDGE_COLUMNS, "anchor_id", "size"])

    if max_nodes is not None and max_nodes * (max_nodes - 1) // 2 <= TASK_EDGES:
        return cluster_in_tasks(edges)
    edges = materialize(edges)
    edge_counts = edges.groupBy("component_id").count()
    large_components, (n_large,) = measure(
        edge_counts.where(col("count") > TASK_EDGES), count("*")
    )
    if n_large == 0:
        return cluster_in_tasks(edges)
    large_components = broadcast_if_small(large_components, n_large)
    small_edges, large_edges = (
        edges.join(large_components, "component_id", how) for how in ("anti", "semi")
    )
    return cluster_in_tasks(small_edges).union(_cluster_with_joins(large_edges, cutoff))
