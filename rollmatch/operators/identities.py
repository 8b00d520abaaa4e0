"""Assign pupil ids that are stable across runs, even as clusters grow, merge, split or shrink.

An anchor id is not stable: it changes when the first record is removed or an earlier one joins.
Each old id therefore passes to its *successor*, the new cluster that contains the largest number
of its remaining records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from rollmatch.operators.sequences import with_row_number
from rollmatch.session import measure


def find_successor_clusters(old_ids: DataFrame) -> DataFrame:
    """Map each ``old_id`` to its most frequent ``anchor_id``, breaking ties by the lowest id."""
    overlap_counts = (
        old_ids.dropna(subset="old_id").groupBy("old_id", "anchor_id").count()
    )
    largest_overlap = F.min(struct(-col("count"), "anchor_id"))
    return overlap_counts.groupBy("old_id").agg(
        largest_overlap.anchor_id.alias("anchor_id")
    )


def allocate_pupil_ids(anchors: DataFrame, issued_ids: DataFrame) -> DataFrame:
    """Assign the smallest positive ids not in ``issued_ids`` as ``pupil_id``, in ``anchor_id`` order.

    Incrementing from the maximum id would overflow in a register that uses the whole range.
    """
    anchors, (n_anchors,) = measure(anchors, count("*"))
    if n_anchors == 0:
        return anchors.withColumn("pupil_id", col("anchor_id"))
    issued_ids, (n_issued,) = measure(
        issued_ids.toDF("pupil_id").distinct(), count("*")
    )
    candidate_ids = anchors.sparkSession.range(1, n_issued + n_anchors + 1).toDF(
        "pupil_id"
    )
    unused_ids = candidate_ids.join(issued_ids, "pupil_id", "left_anti")
    ranked_anchors = with_row_number(anchors.orderBy("anchor_id"), "turn")
    return ranked_anchors.join(
        with_row_number(unused_ids.orderBy("pupil_id"), "turn"), "turn"
    ).drop("turn")


def assign_cluster_ids(
    anchors: DataFrame, successors: DataFrame, issued_ids: DataFrame
) -> DataFrame:
    """Assign each ``anchor_id`` its lowest old id as both ``inherited_id`` and ``pupil_id``.

    ``successors`` is the output of ``find_successor_clusters``. A cluster that inherits no id gets
    a ``pupil_id`` that is not in ``issued_ids``.
    """
    min_old_id = F.min("old_id")
    inherited = successors.groupBy("anchor_id").agg(
        min_old_id.alias("inherited_id"), min_old_id.alias("pupil_id")
    )
    allocated = allocate_pupil_ids(
        anchors.join(successors, "anchor_id", "left_anti"), issued_ids
    )
    return inherited.unionByName(allocated, allowMissingColumns=True)
