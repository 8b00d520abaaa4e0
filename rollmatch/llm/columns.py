"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    concat,
    element_at,
    get,
    greatest,
    lit,
    make_valid_utf8,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

_SURROGATE_ID_BASE = 1 << 62


def clean_text_column(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def id_or_surrogate(name: str, content: Column) -> Column:
    """Return an id column with nulls replaced by a surrogate key >= 2**62 hashed from ``content``."""
    surrogate_id = shiftrightunsigned(xxhash64(content), 2).bitwiseOR(
        _SURROGATE_ID_BASE
    )
    return coalesce(col(name).cast("bigint"), surrogate_id)


def temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    existing_names, prefix = {name.lower() for name in df.columns}, "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(F.array(value), lambda x: body(x))[0]


def scan(values: Column, op: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of an integer array, with a leading 0.

    ``op`` must be associative with identity 0. Each append copies the array, so the values are
    processed in blocks of about sqrt(n) elements.
    """

    def scan_block(block: Column, initial: Column) -> Column:
        return aggregate(
            block,
            F.array(initial),
            lambda acc, x: array_append(acc, op(_last_element(acc), x)),
        )

    def scan_in_blocks(array: Column) -> Column:
        block_size = (sqrt(size(array)) + 64).cast("int")
        return aggregate(
            sequence(lit(1), greatest(size(array), lit(1)), block_size),
            F.array(lit(0)),
            lambda acc, start: concat(
                acc,
                F.slice(
                    scan_block(F.slice(array, start, block_size), _last_element(acc)),
                    2,
                    block_size,
                ),
            ),
        )

    return let(values, scan_in_blocks)


def _last_element(values: Column) -> Column:
    return element_at(values, -1)


def count_at_most(sorted_values: Column, value: Column, max_length: int) -> Column:
    """Count elements <= ``value`` by binary search in an ascending array of up to ``max_length``."""
    strides = lit(
        [1 << bit for bit in reversed(range(max(1, max_length.bit_length())))]
    )
    return aggregate(
        strides,
        lit(0),
        lambda count, stride: when(
            get(sorted_values, count + stride - 1) <= value, count + stride
        ).otherwise(count),
    )
