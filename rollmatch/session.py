"""Spark session setup, and shared storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class MissingSetting(RuntimeError):
    """Raised when a required session setting is missing and has no safe default."""


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the settings the jobs require, plus any overrides."""
    merged_settings = {**SESSION_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("rollmatch")
        .config(map=merged_settings)
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all executors share the driver's disk."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise MissingSetting(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rollmatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/rollmatch-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` as Parquet under the checkpoint directory, and read them back.

    A checkpoint retains the optimizer's size estimate, and every join multiplies these estimates,
    so planning in an iterative job is soon dominated by big-integer arithmetic. A Parquet table
    has accurate size statistics and supports column pruning.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


def measure(
    rows: DataFrame,
    *figures: Column,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, list[int]]:
    """Materialize ``rows`` with ``keep``, observing the integer aggregates ``figures`` in one pass.

    Return the materialized DataFrame and the aggregate values, which are 0 for empty input.
    """
    metrics = {f"figure{i}": metric for i, metric in enumerate(figures)}
    observation = Observation()
    materialized_df = keep(
        rows.observe(observation, *(metrics[name].alias(name) for name in metrics))
    )
    metric_values = observation.get
    return materialized_df, [metric_values[name] or 0 for name in metrics]


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan with too few splits across all cores before costly per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.select().rdd.getNumPartitions()
    return df.repartition(parallelism) if 2 * num_partitions <= parallelism else df


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a stage whose cost is driven by its output size.

    Adaptive query execution only considers input bytes, so it would assign too few partitions.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
