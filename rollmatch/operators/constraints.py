"""Key constraints, checked as jobs because files do not enforce them."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc


class KeyViolation(ValueError):
    """A key is null or occurs more than once."""


def find_key_violations(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The values of ``keys`` that are repeated or hold a null, with their ``n_rows``."""
    faults = [col("n_rows") > 1, *(col(key).isNull() for key in keys)]
    return (
        rows.groupBy(*keys).agg(count("*").alias("n_rows")).where(reduce(or_, faults))
    )


def require_unique(rows: DataFrame, keys: Sequence[str]) -> None:
    """Stop the job unless ``keys`` identify every row."""
    example = find_key_violations(rows, keys).orderBy(desc("n_rows")).first()
    if example is not None:
        raise KeyViolation(f"({', '.join(keys)}) is not a key: {example.asDict()}")
