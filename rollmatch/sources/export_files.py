"""Read CSV exports as text lines with line numbers.

Spark's CSV reader skips empty lines and does not report a row's source line. Data providers need
both to fix a file, so the files are read as text and the lines are parsed against the schema later.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from rollmatch.operators.joins import join_lookup
from rollmatch.session import materialize


def _add_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add a 1-based, per-file ``line_no`` and a unique ``line_id`` to text straight from a scan.

    Large files are read as parallel splits. Lines are numbered within each split, then offset by
    the cumulative line count of the preceding splits.
    """
    lines_df = materialize(text_df.withColumn("line_id", monotonically_increasing_id()))
    split_keys = ["file_path", "split_start"]
    running_total = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("size"), F.max("line_id").alias("last_id"))
        .select(*split_keys, (running_total - col("last_id")).alias("shift"))
    )
    line_no = (col("line_id") + col("shift")).alias("line_no")
    joined_df = join_lookup(lines_df, offsets_df, split_keys)
    return joined_df.select("line_id", "file_path", "file_name", line_no, "line_text")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file or directory of files as numbered lines. Line 1 of each is its header."""
    return add_line_numbers(
        _add_file_metadata(spark.read.text(path, recursiveFileLookup=True))
    )


def stream_export(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream new files in ``input_dir`` as text; pass each micro-batch to ``add_line_numbers``."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _add_file_metadata(reader.text(input_dir, recursiveFileLookup=True))
