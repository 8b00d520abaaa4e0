"""Streaming ingestion of export files."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.enrolment import ENROLMENT_SCHEMA
from rollmatch.layout import TableSchema
from rollmatch.operators import export_lines
from rollmatch.operators.cleaning import clean_values
from rollmatch.session import materialize
from rollmatch.sources.export_files import add_line_numbers
from rollmatch.sources.keyed_tables import KeyedTable
from rollmatch.sources.tables import StoredTable
from rollmatch.streaming.runner import StreamJob


class ExportIngest(StreamJob):
    """Maintains a clean table and a quarantine table from the ``stream_export`` stream.

    Every line with a key is retained in ``lines``, since a later file may conflict with it. The
    record is then deleted from the clean table and its earlier lines are quarantined too. Each
    micro-batch reads back only the buckets that contain its keys.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: TableSchema = ENROLMENT_SCHEMA
    ) -> None:
        super().__init__(folder, StoredTable(spark, f"{folder}/arrivals"))
        self.layout = schema
        self.lines = KeyedTable(
            spark, f"{folder}/lines", ["rec_no", "file_path", "line_no"]
        )
        self.clean = KeyedTable(spark, f"{folder}/clean", ["rec_no"])
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", ["file_path", "line_no"]
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        schema = self.layout
        parsed_df = self.land(
            export_lines.parse_lines(add_line_numbers(batch_df), schema), batch
        )
        self.lines.upsert(export_lines.filter_well_formed(parsed_df), batch=batch)
        same_key_lines_df = self.lines.matching(parsed_df)
        grouped_df = materialize(export_lines.group_lines_by_key(same_key_lines_df))
        rejected_df = export_lines.find_malformed_lines(parsed_df, schema).union(
            export_lines.find_conflicting_lines(same_key_lines_df, grouped_df)
        )
        self.quarantine.upsert(rejected_df.drop("line_id"), batch=batch)
        records_df = export_lines.export_records(grouped_df, schema).drop(
            *schema.raw_only
        )
        self.clean.upsert(
            clean_values(records_df, schema), grouped_df.where("in_conflict"), batch
        )

    def result(self) -> DataFrame:
        return self.clean.read()
