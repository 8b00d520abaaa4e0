"""Tests that streaming jobs match batch results despite out-of-order data and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollmatch.queries import streams_sql
from rollmatch.sources.dataset import SCHEMAS, Dataset
from rollmatch.sources.export_files import stream_export
from rollmatch.streaming.ingest import ExportIngest
from rollmatch.streaming.labels import LabelMonitor
from rollmatch.streaming.matching import ArrivalWarnings, DoubleEntries, LiveReport
from rollmatch.streaming.register import DailyIntake, RegisterUpsert
from rollmatch.streaming.runner import read_parquet_stream
from tests.support import (
    SMALL_LAYOUT,
    assert_same_as_sql,
    to_multiset,
    fail_on_table_write,
    write_csv,
)


def build(job_cls, dataset, state_dir):
    if job_cls in (RegisterUpsert, DailyIntake):
        return job_cls(dataset.spark, state_dir)
    return job_cls(
        dataset.spark if job_cls is DoubleEntries else dataset.register(),
        dataset.model(),
        state_dir,
    )


@pytest.mark.parametrize(
    "job, source, last_table, statement",
    [
        (
            RegisterUpsert,
            "enrolment_changes",
            "edited_records",
            streams_sql.EDITED_RECORDS,
        ),
        (DailyIntake, "enrolment_changes", "daily_intake", streams_sql.DAILY_INTAKE),
        (
            ArrivalWarnings,
            "enrolment_changes",
            "warnings",
            streams_sql.ARRIVAL_WARNINGS,
        ),
        (
            DoubleEntries,
            "enrolment_changes",
            "double_entries",
            streams_sql.DOUBLE_ENTRIES,
        ),
        (LiveReport, "enrolment_changes", "report", streams_sql.CURRENT_REPORT),
        (LabelMonitor, "pair_labels", "weekly_agreement", streams_sql.WEEKLY_AGREEMENT),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restarted_stream_matches_batch_result(
    spark, odd_dir, odd_sql, tmp_path, job, source, last_table, statement
):
    dataset = Dataset(spark, odd_dir)
    input_dir = tmp_path / "inbox"
    state_dir = f"{tmp_path}/state"
    input_dir.mkdir()
    rows = pq.read_table(dataset.path(source))
    order = random.Random(1).sample(range(len(rows)), len(rows))
    stream_df = read_parquet_stream(
        spark, str(input_dir), SCHEMAS[source], files_per_batch=1
    )

    pq.write_table(rows.take(order[:50]), input_dir / "first.parquet")
    build(job, dataset, state_dir).catch_up(stream_df)
    pq.write_table(rows.take(order[40:80]), input_dir / "second.parquet")
    pq.write_table(rows.take(order[70:] + order[:10]), input_dir / "third.parquet")
    for completed in (False, True):
        expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
        with fail_on_table_write(last_table, completed), expect_failure:
            build(job, dataset, state_dir).catch_up(stream_df)
    assert_same_as_sql(
        build(job, dataset, state_dir).catch_up(stream_df), odd_sql, statement
    )


def test_later_key_conflict_quarantines_loaded_record(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    write_csv(input_dir / "a.csv", ["1,2020,A,,", "2,2020,B,,", ""])
    stream_df = stream_export(spark, str(input_dir), files_per_batch=1)
    job = ExportIngest(spark, f"{tmp_path}/state", SMALL_LAYOUT)
    assert job.catch_up(stream_df).count() == 2

    write_csv(input_dir / "b.csv", ["01,2020,A,,", "2,2020,B,,", "3,2020, ,,"])
    with fail_on_table_write("clean"), pytest.raises(StreamingQueryException):
        job.catch_up(stream_df)
    write_csv(input_dir / "c.csv", ["1,2020,A,,"])
    job = ExportIngest(spark, f"{tmp_path}/state", SMALL_LAYOUT)
    assert to_multiset(job.catch_up(stream_df)) == to_multiset(
        [(2, "2020", "b", "", 2), (3, "2020", None, "", 1)]
    )
    assert to_multiset(
        job.quarantine.read().select("file_name", "line_no", "reason")
    ) == to_multiset(
        [("a.csv", 4, "field_count")]
        + [(f"{name}.csv", 2, "key_conflict") for name in "abc"]
    )
