"""Queries that run each streaming job until it has processed all available changes or labels."""

from pyspark.sql import DataFrame, SparkSession

from rollmatch.session import scratch_folder
from rollmatch.sources.dataset import SCHEMAS, Dataset
from rollmatch.streaming.labels import LabelMonitor
from rollmatch.streaming.matching import ArrivalWarnings, DoubleEntries, LiveReport
from rollmatch.streaming.register import DailyIntake, RegisterUpsert
from rollmatch.streaming.runner import read_parquet_stream


def _read_table_stream(
    dataset: Dataset, table_name: str = "enrolment_changes"
) -> DataFrame:
    return read_parquet_stream(
        dataset.spark, dataset.path(table_name), SCHEMAS[table_name]
    )


def stream_register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed and return the latest cleaned state of each changed record."""
    return RegisterUpsert(spark, scratch_folder(spark)).catch_up(
        _read_table_stream(Dataset(spark, data_dir))
    )


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming, late and incomplete records per day and school."""
    return DailyIntake(spark, scratch_folder(spark)).catch_up(
        _read_table_stream(Dataset(spark, data_dir))
    )


def stream_match_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warnings for incoming pupils already registered under another enrolment number."""
    dataset = Dataset(spark, data_dir)
    matcher = ArrivalWarnings(
        dataset.register(), dataset.model(), scratch_folder(spark)
    )
    return matcher.catch_up(_read_table_stream(dataset))


def stream_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pairs of inserts for the same pupil within 24 hours of each other."""
    dataset = Dataset(spark, data_dir)
    return DoubleEntries(spark, dataset.model(), scratch_folder(spark)).catch_up(
        _read_table_stream(dataset)
    )


def stream_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the duplicate report from the register's change feed."""
    dataset = Dataset(spark, data_dir)
    return LiveReport(
        dataset.register(), dataset.model(), scratch_folder(spark)
    ).catch_up(_read_table_stream(dataset))


def stream_label_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly agreement between the saved model's predictions and the labels."""
    dataset = Dataset(spark, data_dir)
    monitor = LabelMonitor(dataset.register(), dataset.model(), scratch_folder(spark))
    return monitor.catch_up(_read_table_stream(dataset, "pair_labels"))
