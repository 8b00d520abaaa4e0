"""Helper expressions for counting and comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    shiftright,
    when,
)

WIDE_INTEGER_TYPE = "decimal(38,0)"


def pairs_among(size: Column) -> Column:
    """Return the pair count n(n-1)/2, halving first to avoid intermediate overflow."""
    return shiftright(size, 1) * (size - 1).bitwiseOR(1)


def total(value: Column, condition: Column | None = None) -> Column:
    """Sum ``value`` over rows matching the optional ``condition``, returning 0 instead of null."""
    filtered_value = value if condition is None else when(condition, value)
    return coalesce(F.sum(filtered_value), lit(0))


def is_distinct_from(left_col: str, right_col: str) -> Column:
    """Return whether two columns differ, using null-safe comparison."""
    return ~col(left_col).eqNullSafe(col(right_col))


def ordered_id_pair(
    left_col: str = "left_id", right_col: str = "right_id"
) -> list[Column]:
    """Return the smaller of two ids as ``left_id`` and the larger as ``right_id``."""
    return [
        least(left_col, right_col).alias("left_id"),
        greatest(left_col, right_col).alias("right_id"),
    ]


def prevent_inlining(value: Column) -> Column:
    """Prevent an expensive expression from being inlined and recomputed in downstream filters."""
    return explode(array(value))
