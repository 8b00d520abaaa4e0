"""Clean raw records without trimming or truncating: spaces, accents and leading zeros are kept."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollmatch.functions.text import blank_to_null, lower_case
from rollmatch.layout import TableSchema


def nullify_empty(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty and space-only strings in ``columns`` with null."""
    return records.withColumns({name: blank_to_null(col(name)) for name in columns})


def lowercase(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lowercase ``columns``. Numeric columns are cast to decimal strings."""
    return records.withColumns({name: lower_case(col(name)) for name in columns})


def clean_values(records: DataFrame, schema: TableSchema) -> DataFrame:
    """Clean the ``schema`` columns present in ``records``, leaving other columns unchanged."""
    input_columns = set(records.columns)
    nullified = nullify_empty(
        records, [name for name in schema.nullified if name in input_columns]
    )
    text_columns = [
        name
        for name in (*schema.cleaned_to_text, *schema.widths)
        if name in input_columns
    ]
    return lowercase(nullified, text_columns)


def clean_records(raw: DataFrame, schema: TableSchema) -> DataFrame:
    """Select the schema's ``clean_columns`` from a raw table and clean their values."""
    return clean_values(raw.select(schema.clean_columns), schema)


def prepare_match_records(
    records: DataFrame, schema: TableSchema, fields: Sequence[str]
) -> DataFrame:
    """Return ``rec_no`` and the cleaned ``fields``."""
    return clean_values(records.select("rec_no", *fields), schema)
