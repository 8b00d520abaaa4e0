"""Row numbering that avoids sorting an entire table or a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from rollmatch.functions.literals import array_literal
from rollmatch.operators.joins import broadcast_if_small, join_lookup
from rollmatch.session import materialize, measure

# Groups with at most this many rows are sorted in a single task.
MAX_WINDOW_ROWS = 1_000

# monotonically_increasing_id stores a row's offset within its partition in these low bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def with_row_number(df: DataFrame, column_name: str) -> DataFrame:
    """Add consecutive 1-based row numbers that are stable across reads and follow any sort order."""
    offsets_df = materialize(
        df.withColumns(
            {
                "_part": spark_partition_id(),
                "_place": monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK),
            }
        )
    )
    partition_sizes = dict(offsets_df.groupBy("_part").count().collect())
    partition_starts = [1]
    for partition_id in range(max(partition_sizes, default=0)):
        partition_starts.append(
            partition_starts[-1] + partition_sizes.get(partition_id, 0)
        )
    partition_start = array_literal(partition_starts, "array<bigint>")[col("_part")]
    return offsets_df.withColumn(column_name, partition_start + col("_place")).drop(
        "_part", "_place"
    )


def with_previous_row(
    df: DataFrame,
    group_column: str,
    order_by: Sequence[Column],
    lag_columns: Sequence[str],
) -> DataFrame:
    """Add the 1-based row number per group as ``place`` and the previous row as struct ``previous``.

    ``df`` is read more than once. Small groups are shuffled once; only large groups are
    range-partitioned.
    """
    group_sizes = df.groupBy(col(group_column).alias("_large")).count()
    large_groups, (n_large,) = measure(
        group_sizes.where(col("count") > MAX_WINDOW_ROWS), count("*")
    )
    if not n_large:
        return _lag_with_window(df, [group_column], order_by, lag_columns)
    large_groups, join_condition = broadcast_if_small(large_groups, n_large), col(
        group_column
    ).eqNullSafe(col("_large"))
    small_df, large_df = (
        df.join(large_groups, join_condition, how) for how in ("anti", "semi")
    )
    numbered_df = _lag_with_window(small_df, [group_column], order_by, lag_columns)
    return numbered_df.unionByName(
        _lag_with_range_partitions(large_df, group_column, order_by, lag_columns)
    )


def _lag_with_window(
    df: DataFrame,
    partition_keys: Sequence[str],
    order_by: Sequence[Column],
    lag_columns: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    return df.withColumns(
        {
            "place": row_number().over(window),
            "previous": lag(struct(*lag_columns)).over(window),
        }
    )


def _lag_with_range_partitions(
    df: DataFrame,
    group_column: str,
    order_by: Sequence[Column],
    lag_columns: Sequence[str],
) -> DataFrame:
    """Compute row numbers and lags over range partitions, so a large group spans several tasks.

    Each partition is numbered independently, then adjusted using a one-row summary of the
    preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(col(group_column), *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    lag_struct = struct(*lag_columns)
    numbered_df = _lag_with_window(
        partitioned_df, [group_column, "_range"], order_by, lag_columns
    )
    range_window = Window.partitionBy(group_column).orderBy("_range")
    range_offsets = (
        numbered_df.groupBy(group_column, "_range")
        .agg(count("*").alias("size"), max_by(lag_struct, "place").alias("last"))
        .select(
            group_column,
            "_range",
            (F.sum("size").over(range_window) - col("size")).alias("_before"),
            lag("last").over(range_window).alias("_handed_on"),
        )
        .where(col("_before") > 0)
    )
    return (
        join_lookup(numbered_df, range_offsets, [group_column, "_range"], "left")
        .withColumn("place", col("place") + coalesce("_before", lit(0)))
        .withColumn("previous", coalesce("previous", "_handed_on"))
        .drop("_range", "_before", "_handed_on")
    )
