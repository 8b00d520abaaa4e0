"""Persistent pupil ids that other systems can reference across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from rollmatch.functions.arithmetic import is_distinct_from
from rollmatch.operators.identities import assign_cluster_ids, find_successor_clusters
from rollmatch.operators.joins import join_lookup
from rollmatch.session import store
from rollmatch.sources.tables import StoredTable


class PupilIdStore:
    """Maps every record and every retired id to a current ``pupil_id``.

    Both mappings are stored in one table, so an interrupted run changes neither.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path)

    def records(self) -> DataFrame:
        """Return each ``rec_no`` with its ``pupil_id``."""
        return self.table.read().dropna(subset="rec_no").select("rec_no", "pupil_id")

    def retired(self) -> DataFrame:
        """Return each ``retired_id`` from any run, with the ``pupil_id`` it was merged into, if any."""
        return (
            self.table.read()
            .dropna(subset="retired_id")
            .select("retired_id", "pupil_id")
        )

    def carry_over(self, clusters: DataFrame) -> DataFrame:
        """Assign the stored ids to the ``clusters`` of a new run and persist the result.

        Returns each ``rec_no`` with its ``anchor_id``, its own ``old_id``, and its cluster's
        ``inherited_id`` and ``pupil_id``. The first run uses anchor ids as pupil ids. Ids are never
        reissued, and unchanged clusters keep theirs.
        """
        clusters = clusters.select("rec_no", "anchor_id")
        null_id = lit(None).cast("bigint")
        if not self.table.exists():
            initial_df = clusters.toDF("rec_no", "pupil_id").withColumn(
                "retired_id", null_id
            )
            return self.table.replace(initial_df).select(
                "rec_no",
                col("pupil_id").alias("anchor_id"),
                null_id.alias("old_id"),
                null_id.alias("inherited_id"),
                "pupil_id",
            )
        previous_df = self.table.read().withColumnRenamed("pupil_id", "old_id")
        members = store(
            clusters.join(previous_df.select("rec_no", "old_id"), "rec_no", "left")
        )
        issued_id = coalesce("retired_id", "old_id").alias("retired_id")
        issued_ids = previous_df.select(issued_id, "old_id").distinct()
        successor_clusters = store(find_successor_clusters(members))
        anchors = members.select("anchor_id").distinct()
        cluster_ids = store(
            assign_cluster_ids(
                anchors, successor_clusters, issued_ids.select("retired_id")
            )
        )

        successor_ids = successor_clusters.join(cluster_ids, "anchor_id").select(
            "old_id", "pupil_id"
        )
        retired_ids = join_lookup(issued_ids, successor_ids, ["old_id"], "left").drop(
            "old_id"
        )
        retired_ids = retired_ids.where(is_distinct_from("retired_id", "pupil_id"))
        assignments = join_lookup(members, cluster_ids, ["anchor_id"])
        updated_df = assignments.select("rec_no", "pupil_id").unionByName(
            retired_ids, allowMissingColumns=True
        )
        self.table.replace(updated_df)
        return assignments
