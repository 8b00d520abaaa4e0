"""Streaming views of the change feed: current record state and daily intake counts."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, when

from rollmatch.enrolment import CORE_FIELDS, ENROLMENT_SCHEMA, NUMBER, compared_field
from rollmatch.functions.features import read_view
from rollmatch.functions.text import blank_to_empty
from rollmatch.operators.changes import VERSION_COLUMNS, is_delete, latest_changes
from rollmatch.operators.cleaning import clean_values
from rollmatch.sources.keyed_tables import KeyedTable
from rollmatch.streaming.runner import StreamJob, deduplicate_changes

LATENESS_THRESHOLD = "interval 24 hours"


class RegisterUpsert(StreamJob):
    """Upserts the cleaned ``fields`` from the latest change to each record."""

    mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fields: Sequence[str] = (NUMBER, *CORE_FIELDS),
    ) -> None:
        super().__init__(
            folder, KeyedTable(spark, f"{folder}/edited_records", ["rec_no"])
        )
        self.fields = fields

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        changes_df = deduplicate_changes(
            stream_df.select("rec_no", "op", *VERSION_COLUMNS, *self.fields)
        )
        latest_df = latest_changes(changes_df, count("*").alias("n_changes"))
        return clean_values(latest_df, ENROLMENT_SCHEMA).select(
            "rec_no",
            "n_changes",
            col("change_id").alias("last_change_id"),
            is_delete().alias("is_deleted"),
            *(when(~is_delete(), col(name)).alias(name) for name in self.fields),
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        self.landing.upsert(batch_df, batch=batch)

    def result(self) -> DataFrame:
        return self.landing.read()


class DailyIntake(StreamJob):
    """Counts inserts and updates per day and school. Late data updates its event date's counts."""

    mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        daily_table = KeyedTable(
            spark, f"{folder}/daily_intake", ["change_date", "inep"]
        )
        super().__init__(folder, daily_table)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        null_checks = (
            read_view(compared_field(name).view).isNull() for name in CORE_FIELDS
        )
        upserts_df = stream_df.where(~is_delete()).select(
            "change_id",
            "op",
            col("changed_at").cast("date").alias("change_date"),
            blank_to_empty(col("inep")).alias("inep"),
            (col("received_at") > col("changed_at") + expr(LATENESS_THRESHOLD)).alias(
                "is_late"
            ),
            reduce(or_, null_checks).alias("is_incomplete"),
        )
        return (
            deduplicate_changes(upserts_df)
            .groupBy(*self.landing.keys)
            .agg(
                count_if(col("op") == "insert").alias("n_inserts"),
                count_if(col("op") == "update").alias("n_updates"),
                count_if("is_late").alias("n_late"),
                count_if("is_incomplete").alias("n_incomplete"),
            )
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        self.landing.upsert(batch_df, batch=batch)

    def result(self) -> DataFrame:
        return self.landing.read()
