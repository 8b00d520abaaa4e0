"""Parse the lines of a CSV export into records and rejected lines.

Every comma is a delimiter and fields map to columns by position. A line is well-formed if it has
one field per column and an integer key. Identical lines are deduplicated. If differing lines share
a key, all of them are rejected, since there is no way to tell which one is correct.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    length,
    lit,
    octet_length,
    posexplode,
    replace,
    split,
    substring,
    substring_index,
    when,
)

from rollmatch.functions.arithmetic import prevent_inlining
from rollmatch.functions.text import is_blank, parse_integer
from rollmatch.layout import TableSchema
from rollmatch.operators.joins import join_lookup


def _fields() -> Column:
    return split("line_text", ",")


def parse_lines(lines: DataFrame, schema: TableSchema) -> DataFrame:
    """Drop header lines and add ``n_fields`` and ``rec_no``, which is null for malformed lines."""
    text = col("line_text")
    n_fields = octet_length(text) - octet_length(replace(text, lit(","))) + 1
    key = parse_integer(substring_index(text, ",", 1), schema.integers["rec_no"])
    return (
        lines.where(col("line_no") != 1)
        .withColumn("n_fields", n_fields)
        .withColumn(
            "rec_no",
            prevent_inlining(when(col("n_fields") == len(schema.columns), key)),
        )
    )


def filter_well_formed(parsed_lines: DataFrame) -> DataFrame:
    """Keep the parsed lines that have the expected number of fields and an integer key."""
    return parsed_lines.where(col("rec_no").isNotNull())


def group_lines_by_key(parsed_lines: DataFrame) -> DataFrame:
    """Group well-formed lines by ``rec_no``, with ``n_lines``, ``in_conflict`` and one ``line_text``."""
    return (
        filter_well_formed(parsed_lines)
        .groupBy("rec_no")
        .agg(
            count("*").alias("n_lines"),
            (F.min("line_text") != F.max("line_text")).alias("in_conflict"),
            F.min("line_text").alias("line_text"),
        )
    )


def export_records(lines_by_key: DataFrame, schema: TableSchema) -> DataFrame:
    """Return one raw record per conflict-free key, with ``n_lines``; invalid integers become null."""
    columns = []
    for position, name in enumerate(schema.columns):
        value = col("fields")[position]
        typed_value = (
            parse_integer(value, schema.integers[name])
            if name in schema.integers
            else value
        )
        columns.append(col(name) if name == "rec_no" else typed_value.alias(name))
    accepted = lines_by_key.where(~col("in_conflict")).withColumn("fields", _fields())
    return accepted.select(*columns, "n_lines")


def find_malformed_lines(parsed_lines: DataFrame, schema: TableSchema) -> DataFrame:
    """Return the malformed lines, with the ``reason`` ``field_count`` or ``bad_key``."""
    reason = when(col("n_fields") != len(schema.columns), "field_count").otherwise(
        "bad_key"
    )
    rejected = parsed_lines.where(col("rec_no").isNull())
    return rejected.drop("rec_no").withColumn("reason", reason)


def find_conflicting_lines(
    parsed_lines: DataFrame, lines_by_key: DataFrame
) -> DataFrame:
    """Return all lines with a conflicting key, with the ``reason`` ``key_conflict``."""
    conflicting_keys = lines_by_key.where("in_conflict").select("rec_no")
    rejected = join_lookup(
        filter_well_formed(parsed_lines), conflicting_keys, ["rec_no"]
    )
    return rejected.drop("rec_no").withColumn("reason", lit("key_conflict"))


def find_rejected_lines(
    parsed_lines: DataFrame, lines_by_key: DataFrame, schema: TableSchema
) -> DataFrame:
    """Return every data line that yields no record, with the rejection ``reason``."""
    return find_malformed_lines(parsed_lines, schema).union(
        find_conflicting_lines(parsed_lines, lines_by_key)
    )


def find_schema_violations(parsed_lines: DataFrame, schema: TableSchema) -> DataFrame:
    """Return each field that violates its declared type or width, with its ``conformed`` value."""
    column_names = lit(schema.columns)
    widths = lit([schema.widths.get(name) for name in schema.columns]).cast(
        "array<int>"
    )
    position = col("place")
    value = col("raw_value")
    violation = when(length(value) > widths[position], "too_wide")
    for index, sql_type in enumerate(schema.integers.values()):
        is_unparseable = ~is_blank(value) & parse_integer(value, sql_type).isNull()
        violation = violation.when((position == index) & is_unparseable, "bad_integer")
    return (
        filter_well_formed(parsed_lines)
        .select("*", posexplode(_fields()).alias("place", "raw_value"))
        .where(violation.isNotNull())
        .select(
            "line_id",
            "file_name",
            "line_no",
            column_names[position].alias("column_name"),
            violation.alias("problem"),
            value,
            substring(value, 1, widths[position]).alias("conformed"),
        )
    )


def truncate_to_widths(records: DataFrame, schema: TableSchema) -> DataFrame:
    """Truncate text columns to their declared widths, for targets with length limits."""
    max_widths = {
        name: width for name, width in schema.widths.items() if width is not None
    }
    return records.withColumns(
        {name: substring(name, 1, width) for name, width in max_widths.items()}
    )


def find_append_violations(parsed_lines: DataFrame, register: DataFrame) -> DataFrame:
    """Return the keys that appending all well-formed lines to the register would duplicate."""
    key_counts = (
        filter_well_formed(parsed_lines)
        .groupBy("rec_no")
        .agg(
            count("*").alias("n_lines"),
            count_distinct("line_text").alias("n_variants"),
            F.min("line_id").alias("first_line_id"),
        )
    )
    existing_keys = register.select("rec_no", lit(True).alias("in_register"))
    return (
        key_counts.join(existing_keys, "rec_no", "left")
        .fillna({"in_register": False})
        .where((col("n_lines") > 1) | col("in_register"))
    )
