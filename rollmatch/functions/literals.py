"""Embed small configuration tables, such as a list of rules, in a query as literals."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def array_literal(values: list, sql_type: str) -> Column:
    """Encode a list as a single literal instead of one expression per element."""
    return from_json(lit(json.dumps(values)), sql_type)


def explode_literal_rows(rows: Iterable[Sequence], **column_types: str) -> Column:
    """Repeat each input row once per entry in ``rows``, adding the columns in ``column_types``."""
    struct_fields = ", ".join(
        f"{name}: {sql_type}" for name, sql_type in column_types.items()
    )
    return inline(
        array_literal(
            [dict(zip(column_types, row)) for row in rows],
            f"array<struct<{struct_fields}>>",
        )
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema given by ``column_types``."""
    return spark.range(1, numPartitions=1).select(
        explode_literal_rows(rows, **column_types)
    )
