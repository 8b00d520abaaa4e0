"""Load a CSV export as a new register, or append or upsert it into an existing one."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from rollmatch.enrolment import ENROLMENT_SCHEMA
from rollmatch.layout import TableSchema
from rollmatch.operators import export_lines
from rollmatch.operators.cleaning import clean_records
from rollmatch.operators.constraints import require_unique
from rollmatch.session import materialize
from rollmatch.sources.export_files import read_export
from rollmatch.sources.keyed_tables import KeyedTable
from rollmatch.sources.tables import StoredTable


@dataclass(frozen=True)
class LoadedExport:
    """The stored output tables of a load."""

    raw: DataFrame
    clean: DataFrame
    quarantine: DataFrame
    flagged_values: DataFrame


class ParsedExport:
    """The lines of one export, parsed and checked for conflicting keys.

    Set ``keep_lines`` to materialize the parsed lines, so jobs that need more than the records
    parse them only once.
    """

    def __init__(
        self,
        lines: DataFrame,
        schema: TableSchema = ENROLMENT_SCHEMA,
        keep_lines: bool = False,
    ) -> None:
        self.layout = schema
        parsed = export_lines.parse_lines(lines, schema)
        self.parsed = materialize(parsed) if keep_lines else parsed
        self._by_key = materialize(export_lines.group_lines_by_key(self.parsed))

    def records(self) -> DataFrame:
        """Return the raw records parsed from the lines."""
        return export_lines.export_records(self._by_key, self.layout).drop("n_lines")

    def quarantine(self, folder: str) -> DataFrame:
        """Write the rejected lines and their counts per file and reason, and return the lines."""
        spark = self.parsed.sparkSession
        rejected_df = export_lines.find_rejected_lines(
            self.parsed, self._by_key, self.layout
        )
        quarantine_df = StoredTable(spark, f"{folder}/quarantine").replace(rejected_df)
        counts = quarantine_df.groupBy("file_name", "reason").agg(
            count("*").alias("n_lines")
        )
        StoredTable(spark, f"{folder}/quarantine_counts").replace(counts)
        return quarantine_df


def load_export(
    spark: SparkSession,
    source: str,
    folder: str,
    schema: TableSchema = ENROLMENT_SCHEMA,
    truncate: bool = False,
) -> LoadedExport:
    """Overwrite the raw and clean tables in ``folder`` with the CSV files at ``source``.

    Values that exceed their column width and invalid integers are flagged. The former are
    truncated only if ``truncate`` is set.
    """
    export = ParsedExport(read_export(spark, source), schema, keep_lines=True)
    quarantine_df = export.quarantine(folder)
    violations = export_lines.find_schema_violations(export.parsed, schema)
    flagged_df = StoredTable(spark, f"{folder}/flagged_values").replace(violations)
    records = export.records()
    require_unique(records, ["rec_no"])
    if truncate:
        records = export_lines.truncate_to_widths(records, schema)
    raw_df = StoredTable(spark, f"{folder}/raw").replace(records)
    return LoadedExport(
        raw_df, rebuild_clean_table(raw_df, folder, schema), quarantine_df, flagged_df
    )


def rebuild_clean_table(
    raw_df: DataFrame, folder: str, schema: TableSchema = ENROLMENT_SCHEMA
) -> DataFrame:
    """Overwrite the clean table in ``folder`` and return the stored result."""
    return StoredTable(raw_df.sparkSession, f"{folder}/clean").replace(
        clean_records(raw_df, schema)
    )


def append_export(
    lines: DataFrame, register: StoredTable, schema: TableSchema = ENROLMENT_SCHEMA
) -> DataFrame:
    """Append an export only if all keys remain unique, and return the keys that violate uniqueness.

    If there are any violations, the register is left unchanged.
    """
    parsed = export_lines.parse_lines(lines, schema)
    violations = materialize(
        export_lines.find_append_violations(parsed, register.read())
    )
    if violations.isEmpty():
        register.append(ParsedExport(lines, schema).records())
    return violations


def upsert_export(
    lines: DataFrame,
    register: KeyedTable,
    folder: str,
    schema: TableSchema = ENROLMENT_SCHEMA,
) -> DataFrame:
    """Upsert an export's records with ``origin`` set to "export", and return the register."""
    export = ParsedExport(lines, schema)
    export.quarantine(folder)
    records = export.records()
    require_unique(records, ["rec_no"])
    register.upsert(records.withColumn("origin", lit("export")))
    return register.read()
