"""Many-to-many joins that stay balanced under key skew.

Adaptive query execution splits a join partition by input size, so it cannot detect a small
partition that produces a huge output. These joins therefore count the rows per key first. Each
large group is split into a grid of tiles that are distributed across the cluster (Kolb, Thor and
Rahm, "Load Balancing for MapReduce-based Entity Resolution", 2012). Every pair belongs to exactly
one tile.

A row is replicated once per tile it belongs to. With a fixed tile size, replication would grow
quadratically with group size, so tiles are sized as a fraction of the join's total pair count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rollmatch.operators.joins import KeyFilter, broadcast_if_small, prefix_columns
from rollmatch.session import measure, get_partition_count

TILE_ROWS = 1_000
SLICES_PER_TASK = 4
TILES_PER_TASK = 8
# Capped because the join buffers one side of a tile in memory.
MAX_TILE_ROWS = 100_000
# Approximate number of join rows that a task can sort without spilling.
TASK_ROWS = 400_000


def _with_group_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the key hash used to count groups; a collision affects only load balance."""
    return df.withColumn("_group", xxhash64(*keys))


def _slice_count(size: Column, df: DataFrame, tile_rows: float) -> Column:
    """Return one slice per ``tile_rows`` rows, capped at a few per task to limit replication."""
    return least(
        ceil(size / tile_rows),
        lit(SLICES_PER_TASK * get_partition_count(df.sparkSession)),
    )


def _assign_tiles(df: DataFrame, salt_axis: str, replicate_axis: str) -> DataFrame:
    """Hash each row to one slice of ``salt_axis`` and replicate it along ``replicate_axis``."""
    return df.withColumns(
        {
            salt_axis: expr(f"pmod(xxhash64(rec_no), coalesce({salt_axis}, 1))"),
            replicate_axis: expr(
                f"explode(sequence(0, coalesce({replicate_axis}, 1) - 1))"
            ),
        }
    )


def _join_tiles(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
    joined_df = (
        prefix_columns(left, "left", join_keys)
        .hint("merge")
        .join(prefix_columns(right, "right", join_keys), join_keys)
    )
    return joined_df.drop("_group", "_row", "_column")


class Tiling:
    """Tiling plan for a join: the key groups that produce pairs, and the tile grid for each."""

    def __init__(self, keys: Sequence[str], group_sizes: DataFrame) -> None:
        """Build the plan from ``group_sizes``: ``_left`` and ``_right`` row counts per ``_group``."""
        is_large = greatest("_left", "_right") > TILE_ROWS
        group_sizes, (n_groups, n_large, max_left_rows, n_rows, n_pairs) = measure(
            group_sizes,
            count("*"),
            count_if(is_large),
            F.max("_left"),
            expr("sum(_left + _right)"),
            expr("sum(double(_left) * _right)"),
        )
        default_partitions = get_partition_count(group_sizes.sparkSession)
        target_tile_rows = math.sqrt(n_pairs / (TILES_PER_TASK * default_partitions))
        tile_rows = min(max(target_tile_rows, TILE_ROWS), MAX_TILE_ROWS)
        grids = group_sizes.where(is_large).select(
            "_group",
            _slice_count(col("_left"), group_sizes, tile_rows).alias("_row"),
            _slice_count(col("_right"), group_sizes, tile_rows).alias("_column"),
        )
        self._keys = keys
        self._paired = KeyFilter(group_sizes.select("_group"), n_groups)
        self._large = broadcast_if_small(grids, n_large)
        self._sliced = broadcast_if_small(grids.where("_row > 1"), n_large)
        self._has_sliced_groups = max_left_rows > tile_rows
        self._tasks = max(default_partitions, math.ceil(n_rows / TASK_ROWS))
        self.has_large_groups = n_large > 0
        self._needs_tasks = self.has_large_groups or self._tasks > default_partitions

    @classmethod
    def within(cls, df: DataFrame, keys: Sequence[str]) -> "Tiling":
        """Plan a self-join by counting the rows in each group."""
        group_counts = (
            _with_group_hash(df, keys).groupBy("_group").count().where("count > 1")
        )
        return cls(
            keys, group_counts.selectExpr("_group", "count AS _left", "count AS _right")
        )

    @classmethod
    def of_counts(cls, group_counts: DataFrame, keys: Sequence[str]) -> "Tiling":
        """Plan a self-join from the precomputed ``count`` of each group with multiple rows."""
        group_sizes = _with_group_hash(group_counts, keys).selectExpr(
            "_group", "count AS _left", "count AS _right"
        )
        return cls(keys, group_sizes)

    @classmethod
    def within_distinct(cls, df: DataFrame, key: str, hash_column: str) -> "Tiling":
        """Like ``within``, but deduplicate small groups with identical rows, keeping the lowest ``key``.

        ``hash_column`` holds a 64-bit hash that identifies each row.
        """
        checksum_exprs = [
            f"bit_xor({hash_column}) AS _xor",
            f"sum({hash_column} >> 32) AS _sum",
            "count(*) AS _left",
        ]
        group_checksums = (
            df.groupBy(key).agg(*map(expr, checksum_exprs)).where("_left > 1")
        )
        key_if_large = when(col("_left") > TILE_ROWS, col(key))
        distinct_groups = group_checksums.groupBy(
            "_xor", "_sum", "_left", key_if_large
        ).agg(F.min(key).alias(key))
        return cls(
            [key],
            _with_group_hash(distinct_groups, [key]).selectExpr(
                "_group", "_left", "_left AS _right"
            ),
        )

    @classmethod
    def across(cls, left: DataFrame, right: DataFrame, keys: Sequence[str]) -> "Tiling":
        """Plan a two-table join, skipping nearly all ``right`` groups that are absent from ``left``."""
        left_counts = (
            _with_group_hash(left, keys)
            .groupBy("_group")
            .agg(count("*").alias("_left"))
        )
        left_counts, (n_groups,) = measure(left_counts, count("*"))
        filtered_right = KeyFilter(left_counts.select("_group"), n_groups).apply(
            _with_group_hash(right, keys)
        )
        right_counts = filtered_right.groupBy("_group").agg(count("*").alias("_right"))
        # Force a sort-merge join: the optimizer estimates exploded rows at the size of their
        # source and would broadcast them.
        return cls(keys, left_counts.hint("merge").join(right_counts, "_group"))

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join the planned inputs, filtering out unmatched rows before the shuffle."""
        join_keys = self._join_columns(left)
        left, right = (
            self._paired.apply(_with_group_hash(df, self._keys)) for df in (left, right)
        )
        if self.has_large_groups:
            join_keys += ["_row", "_column"]
            left = _assign_tiles(
                left.join(self._large, "_group", "left"), "_row", "_column"
            )
            right = _assign_tiles(
                right.join(self._large, "_group", "left"), "_column", "_row"
            )
        return _join_tiles(
            self._dealt(left, join_keys), self._dealt(right, join_keys), join_keys
        )

    def self_join(self, df: DataFrame) -> DataFrame:
        """Return each pair of rows in a planned group once, with the lower ``rec_no`` on the left.

        A large group that fits in one tile is joined with the small groups, which are shuffled
        only once.
        """
        if not self._has_sliced_groups:
            return self._whole_pairs(df)
        tiled_pairs = self._tiled_pairs(df, self._sliced)
        return self._whole_pairs(df, self._sliced).unionByName(tiled_pairs)

    def small_pairs(self, df: DataFrame) -> DataFrame:
        """Self-join the groups that need no tiling, reusing one shuffle for both sides."""
        return self._whole_pairs(df, self._large if self.has_large_groups else None)

    def large_pairs(self, df: DataFrame) -> DataFrame:
        """Self-join the large groups, tile by tile."""
        return self._tiled_pairs(df, self._large)

    def _whole_pairs(
        self, df: DataFrame, excluded_groups: DataFrame | None = None
    ) -> DataFrame:
        join_keys = self._join_columns(df)
        small_df = self._paired.apply(_with_group_hash(df, self._keys))
        if excluded_groups is not None:
            small_df = small_df.join(excluded_groups, "_group", "left_anti")
        partitioned_df = self._dealt(small_df, join_keys)
        return _join_tiles(partitioned_df, partitioned_df, join_keys).where(
            "left_id < right_id"
        )

    def _tiled_pairs(self, df: DataFrame, grids: DataFrame) -> DataFrame:
        join_keys = [*self._join_columns(df), "_row", "_column"]
        large_df = _with_group_hash(df, self._keys).join(grids, "_group")
        # Build only the upper triangle of the grid. In off-diagonal tiles, either id may be lower.
        left, right = (
            self._dealt(
                _assign_tiles(large_df, *axes).where("_row <= _column"), join_keys
            )
            for axes in (("_row", "_column"), ("_column", "_row"))
        )
        left = left.withColumn("_is_apart", expr("_row < _column"))
        pairs = _join_tiles(left, right, join_keys).where(
            "left__is_apart OR left_id < right_id"
        )
        left_columns, right_columns = (
            prefix_columns(df.drop(*self._keys), side).columns
            for side in ("left", "right")
        )
        ordered_columns = {
            column: expr(f"if(left_id < right_id, `{column}`, `{opposite_column}`)")
            for column, opposite_column in zip(
                left_columns + right_columns, right_columns + left_columns
            )
        }
        return pairs.drop("left__is_apart").withColumns(ordered_columns)

    def _join_columns(self, df: DataFrame) -> list[str]:
        """Return the join keys, hash first unless the first key is a bigint (numbers sort fastest)."""
        hash_prefix = [] if dict(df.dtypes)[self._keys[0]] == "bigint" else ["_group"]
        return [*hash_prefix, *self._keys]

    def _dealt(self, df: DataFrame, join_keys: list[str]) -> DataFrame:
        df = df if "_group" in join_keys else df.drop("_group")
        return df.repartition(self._tasks, *join_keys) if self._needs_tasks else df


def tiled_self_join(
    df: DataFrame, keys: Sequence[str], max_group_size: int | None = None
) -> DataFrame:
    """Return each pair of rows with equal, non-null ``keys`` once, lower ``rec_no`` on the left.

    ``df`` is read twice. If an upper bound on the group size is known, pass it as
    ``max_group_size`` to skip the count when no group is large enough to need tiling.
    """
    if max_group_size is None or max_group_size > TILE_ROWS:
        return Tiling.within(df, keys).self_join(df)
    return _join_tiles(df, df, list(keys)).where("left_id < right_id")


def pairs_across(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join ``left``, the smaller table, to ``right`` on ``keys``, tiling large groups.

    Both inputs are read twice.
    """
    return Tiling.across(left, right, keys).join(left, right)


def expand_group_members(
    df: DataFrame, group_column: str, size: str, members: DataFrame, seed: str
) -> DataFrame:
    """Join each row to every member of the group identified by ``group_column``.

    ``members`` must also have the ``group_column`` and ``size`` columns, plus a ``seed`` column
    that identifies its rows. Both sides carry the group size, so large groups are salted without
    being recounted.
    """
    n_slices = _slice_count(col(size), df, TILE_ROWS)
    df = df.withColumn("_slice", explode(sequence(lit(0), n_slices - 1)))
    members = members.withColumn("_slice", pmod(xxhash64(seed), n_slices)).drop(size)
    n_partitions = get_partition_count(df.sparkSession)
    join_keys = [group_column, "_slice"]
    joined_df = (
        df.repartition(n_partitions, *join_keys)
        .hint("merge")
        .join(members.repartition(n_partitions, *join_keys), join_keys)
    )
    return joined_df.drop("_slice")
