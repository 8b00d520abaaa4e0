"""Deterministic duplicate detection on normalized fields and shared document numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by

from rollmatch.functions.arithmetic import is_distinct_from
from rollmatch.functions.text import digits, fold, lower_case, lowered, parse_date
from rollmatch.model import Field
from rollmatch.operators.joins import join_lookup


def find_exact_duplicates(
    records: DataFrame, fields: Sequence[Field], number_column: str
) -> DataFrame:
    """Return the records that equal another on all normalized ``fields``, compared null-safely.

    Each row has its group's ``first_id`` and ``group_size``, and ``new_number``: whether its
    ``number_column`` differs from that of the group's first record.
    """
    field_names = [field.name for field in fields]
    normalized_columns = [
        (parse_date if field.comparator == "date" else fold)(col(field.name)).alias(
            field.name
        )
        for field in fields
    ]
    normalized = records.select(
        "rec_no", lower_case(col(number_column)).alias("number"), *normalized_columns
    )
    groups = normalized.groupBy(*field_names).agg(
        F.min("rec_no").alias("first_id"),
        count("*").alias("group_size"),
        min_by("number", "rec_no").alias("first_number"),
    )
    return join_lookup(
        normalized, groups.where(col("group_size") > 1), field_names
    ).select(
        "rec_no",
        "first_id",
        "group_size",
        is_distinct_from("number", "first_number").alias("new_number"),
    )


def find_shared_document_numbers(
    records: DataFrame,
    document_columns: Sequence[str],
    number_column: str,
    name_column: str,
) -> DataFrame:
    """Return the document numbers that occur with two or more values of ``number_column``.

    Only digits are compared. Values with no non-zero digit are placeholders and are ignored.
    """
    normalized = records.select(
        "rec_no",
        lowered(col(number_column)).alias("number"),
        fold(col(name_column)).alias("name"),
        *document_columns,
    )
    documents = (
        normalized.unpivot(
            ["rec_no", "number", "name"], list(document_columns), "field", "document"
        )
        .where(col("document").rlike("[1-9]"))
        .withColumn("digits", digits(col("document")))
    )
    return (
        documents.groupBy("field", "digits")
        .agg(
            count("*").alias("n_records"),
            count_distinct("number").alias("n_numbers"),
            count_distinct("name").alias("n_names"),
            F.min("rec_no").alias("first_id"),
        )
        .where(col("n_numbers") > 1)
    )
