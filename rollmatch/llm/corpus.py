"""Helpers for reading and partitioning a corpus directory of named Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

# A single-file table up to this size is likely one row group, and so is read by one task.
SMALL_FILE_BYTES = 64 << 20
TASK_BYTES = 1 << 20
NARROW_TASK_ROWS = 250_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of one small file to parallelize expensive per-row work."""
    n_bytes = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if (
        n_bytes > SMALL_FILE_BYTES
        or n_bytes < 2 * TASK_BYTES
        or len(df.inputFiles()) != 1
    ):
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(min(parallelism, n_bytes // TASK_BYTES))


def partition_by_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce a DataFrame of narrow rows based on ``n_rows``; a single partition avoids shuffles."""
    return df.coalesce(n_rows // NARROW_TASK_ROWS + 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Flag the 20% of document ids held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
