"""Grouped running totals that tolerate skew, where one group or key may hold most of the table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    broadcast,
    col,
    collect_set,
    count,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    size,
    struct,
    zeroifnull,
)

from rollmatch.llm.columns import temp_column_names
from rollmatch.llm.corpus import partition_by_row_count
from rollmatch.operators.joins import BROADCAST_CELLS
from rollmatch.session import measure, store, get_partition_count

STRIPES_PER_TASK = 4
# Under skew, rows with the same rank are split into runs of at most 2 ** RUN_BITS rows.
RUN_BITS = 16


def _with_base_offsets(stripes_df: DataFrame) -> DataFrame:
    """Add ``base``, the total length of the preceding stripes in the same group."""
    running_total = F.sum("length").over(Window.partitionBy("group").orderBy("stripe"))
    return stripes_df.withColumn("base", running_total - col("length"))


class HashOrderedOffsets:
    """Computes row offsets: the prefix sum of ``length`` per group, ordered by a 64-bit hash.

    The leading bits of the hash, ``rank``, range-partition each group into stripes, so the order
    does not depend on the stripe count. Stripes are pre-aggregated map-side, and only their totals
    are accumulated per group. Hashing cannot split a hot key, so if one skews a stripe, its rows
    are summed in bounded runs.
    """

    def __init__(
        self, df: DataFrame, group: Column, rank: Column, length: Column
    ) -> None:
        self._names = temp_column_names(
            df, "group", "stripe", "rank", "length", "run", "base"
        )
        n_partitions = get_partition_count(df.sparkSession)
        stripe = shiftright(
            rank, 64 - (STRIPES_PER_TASK * n_partitions - 1).bit_length()
        )
        # Wrap the group in a struct to make joins on it null-safe.
        temp_cols = [struct(group.alias("name")), stripe, rank, length.cast("bigint")]
        self._rows = df.withColumns(dict(zip(self._names, temp_cols)))
        totals_df = self._rows.groupBy(self._names[:2]).agg(
            F.sum(self._names[3]), count("*")
        )
        totals_df = totals_df.toDF("group", "stripe", "length", "n")
        metrics = count("*"), F.sum("n"), F.max("n")
        self._stripes, (self._n_stripes, n_rows, max_stripe_rows) = measure(
            totals_df, *metrics, keep=store
        )
        self._is_crowded = max_stripe_rows > max(n_rows // n_partitions, 1 << RUN_BITS)

    def totals(self) -> DataFrame:
        """Return the total ``length`` of each ``group``."""
        by_group = partition_by_row_count(self._stripes, self._n_stripes).groupBy(
            "group.name"
        )
        return by_group.sum("length").toDF("group", "length")

    def with_offsets(self, name: str) -> DataFrame:
        """Add column ``name`` with the total length of the preceding rows in the same group."""
        return self._with_offsets(self._rows, name)

    def with_rough_offsets(self, name: str, cuts_df: DataFrame) -> DataFrame:
        """Add approximate offsets, accurate enough to place each row between the right cut points.

        Each row of ``cuts_df`` has a ``group`` and a ``cut``, an offset within that group. Only
        stripes that contain a cut are shuffled and sorted. Every other row skips the shuffle and
        gets the end offset of the last such stripe before it, which keeps the whole row between
        the same two cuts as its exact offset would.
        """
        group, stripe, *_, boundaries = self._names
        cut = col("cut")
        end = col("base") + col("length")
        boundaries_df = (
            _with_base_offsets(partition_by_row_count(self._stripes, self._n_stripes))
            .join(
                cuts_df.select(struct(col("group").alias("name")).alias("group"), cut),
                "group",
            )
            .where((cut >= col("base")) & (cut < end))
            .groupBy(col("group").alias(group))
            .agg(collect_set(struct("stripe", end.alias("end"))).alias(boundaries))
        )
        row_cells = (
            4 + 4 * size(boundaries) + octet_length(col(group).cast("string")) / 8
        )
        boundaries_df, (n_cells,) = measure(boundaries_df, F.sum(row_cells), keep=store)
        if n_cells > BROADCAST_CELLS:
            return self.with_offsets(name)
        df = self._rows.join(broadcast(boundaries_df), group, "left")
        in_cut_stripe = array_contains(col(boundaries).stripe, col(stripe)).eqNullSafe(
            True
        )
        preceding = F.filter(boundaries, lambda boundary: boundary.stripe < col(stripe))
        approx_df = df.where(~in_cut_stripe).withColumn(
            name, zeroifnull(array_max(preceding.end))
        )
        exact_df = self._with_offsets(df.where(in_cut_stripe).drop(boundaries), name)
        return approx_df.drop(*self._names).union(exact_df)

    def _with_offsets(self, df: DataFrame, name: str) -> DataFrame:
        group, stripe, rank, length, run, base = self._names
        bases_df = _with_base_offsets(self._stripes).select("group", "stripe", "base")
        keys = [group, stripe]
        if self._is_crowded:
            # Materialize the run ids, because a retried task may read its rows in another order.
            run_id = shiftright(monotonically_increasing_id(), RUN_BITS)
            df = store(df.withColumn(run, run_id))
            runs_df = df.groupBy(*keys, rank, run).agg(F.sum(length).alias(length))
            bases_df = self._continued(runs_df, bases_df, keys, [rank, run]).drop(
                length
            )
            keys = [*keys, rank, run]
        offsets_df = self._continued(df, bases_df, keys, [rank])
        return offsets_df.withColumn(name, col(base)).drop(*self._names)

    def _continued(
        self, df: DataFrame, bases_df: DataFrame, keys: list[str], order_by: list[str]
    ) -> DataFrame:
        """Add each row's offset: the base for its ``keys`` plus a prefix sum over ``order_by``."""
        *_, length, _, base = self._names
        window = (
            Window.partitionBy(keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        # A sort-merge join partitions by all the keys, so the window reuses its shuffle.
        return (
            df.hint("merge")
            .join(bases_df.toDF(*keys, base), keys)
            .select(
                *(f"`{column.replace('`', '``')}`" for column in df.columns),
                (col(base) + F.sum(length).over(window) - col(length)).alias(base),
            )
        )
