"""Tests for bucket pruning: a micro-batch reads only the buckets that contain its keys."""

from pathlib import Path

import pytest

from rollmatch.sources.keyed_tables import BUCKETS_SETTING, KeyedTable
from rollmatch.streaming import ingest, labels, matching
from tests.support import (
    MODEL,
    SMALL_LAYOUT,
    create_pair_labels,
    to_multiset,
    settings,
    table,
)

N_BUCKETS = 32


@pytest.fixture
def scanned(spark, monkeypatch):
    """Record the number of buckets scanned by each ``KeyedTable`` lookup, in call order."""
    bucket_counts = []
    original_lookup = KeyedTable.matching

    def lookup_spy(keyed_table, keys_df):
        matched_df = original_lookup(keyed_table, keys_df)
        bucket_counts.append(
            len(
                {
                    Path(path).parent
                    for path in matched_df.inputFiles()
                    if keyed_table.path in path
                }
            )
        )
        return matched_df

    monkeypatch.setattr(KeyedTable, "matching", lookup_spy)
    with settings(spark, {BUCKETS_SETTING: str(N_BUCKETS)}):
        yield bucket_counts


@pytest.mark.parametrize("n_buckets", ["1", "32"])
def test_lookup_returns_only_matching_keys(spark, tmp_path, n_buckets):
    schema = "rec_no bigint, line_no int"
    expected = [(-(2**63), 1), (0, 1), (1, 1), (7, 1), (7, 2), (2**63 - 1, 1)]
    keyed_table = KeyedTable(spark, str(tmp_path), ["rec_no", "line_no"])
    with settings(spark, {BUCKETS_SETTING: n_buckets}):
        keyed_table.replace(table(spark, [*expected, (3, 1), (-9, 1)], schema))
    keys_df = table(spark, [*expected, (None,), (50,)], schema)
    assert to_multiset(keyed_table.matching(keys_df)) == to_multiset(expected)
    assert keyed_table.matching(keys_df.limit(0)).isEmpty()


def test_small_export_scans_few_buckets_of_ingested_lines(spark, tmp_path, scanned):
    job = ingest.ExportIngest(spark, str(tmp_path), SMALL_LAYOUT)
    batch_sizes = [1_000, 1_000, 3]
    for batch_no, size in enumerate(batch_sizes):
        # Each file has a header, one line duplicated across all files, and then new records.
        key_expr = f"if(id = 1, 1, id + {batch_no * 1_000})"
        lines_df = spark.range(0, size, 1, 1).selectExpr(
            f"'{batch_no}' file_path",
            f"'{batch_no}' file_name",
            "0L split_start",
            f"concat({key_expr}, ',2020,A,,') line_text",
        )
        job.store(lines_df, f"batch{batch_no}")
    assert len(scanned) == len(batch_sizes) and 0 < scanned[-1] <= 2
    counts_df = job.result().groupBy("n_lines").count()
    assert to_multiset(counts_df) == to_multiset(
        [(1, sum(batch_sizes) - 2 * len(batch_sizes)), (len(batch_sizes), 1)]
    )


@pytest.fixture(scope="module")
def register(spark):
    # Synthetic pupils, with hashes as names so that no two are similar.
    return spark.range(20_000).selectExpr(
        "id rec_no",
        "md5(string(id)) nome",
        "'1/2/2010' birth_date",
        "'f' sexo",
        "sha1(string(id)) m_name",
        "string(id) matricula",
    )


@pytest.fixture(scope="module")
def twin(register):
    return register.where("rec_no = 777").selectExpr(
        "* EXCEPT (rec_no, matricula)",
        "50000L rec_no",
        "'new' matricula",
        "'insert' op",
        "timestamp_ntz'2025-01-01 00:00:00' changed_at",
        "1L change_id",
    )


def test_single_change_scans_few_buckets_of_large_register(
    register, twin, tmp_path, scanned
):
    job = matching.LiveReport(register, MODEL, str(tmp_path))
    job.store(job.prepare(twin), "batch0")
    assert to_multiset(job.result().select("anchor_id", "rec_no")) == to_multiset(
        [(777, 50_000)]
    )
    assert 0 < max(scanned) <= len(MODEL.rules)


def test_single_insert_scans_few_buckets_of_current_register(
    register, twin, tmp_path, scanned
):
    job = matching.ArrivalWarnings(register, MODEL, str(tmp_path))
    job.store(job.prepare(twin), "batch0")
    assert to_multiset(job.result().select("rec_no", "match_id")) == to_multiset(
        [(50_000, 777)]
    )
    assert 0 < sum(scanned) <= len(MODEL.rules) + 1

    renumbered_df = register.replace("777", "new", "matricula")
    restarted_job = matching.ArrivalWarnings(renumbered_df, MODEL, str(tmp_path))
    restarted_job.store(restarted_job.prepare(twin), "batch1")
    assert restarted_job.result().count() == 1


def test_single_label_scans_at_most_two_buckets_and_restart_reuses_keyed_table(
    spark, register, tmp_path, scanned
):
    label_df = create_pair_labels(spark, [], [(5, 19_000)]).selectExpr(
        "*", "timestamp_ntz'2025-01-01 00:00:00' labelled_at"
    )
    job = labels.LabelMonitor(register, MODEL, str(tmp_path))
    job.store(job.prepare(label_df), "batch0")
    assert to_multiset(job.result().select("tp", "fp", "fn", "tn")) == to_multiset(
        [(0, 0, 0, 1)]
    )
    assert 0 < sum(scanned) <= 2
    restarted_job = labels.LabelMonitor(register, MODEL, str(tmp_path))
    assert (
        restarted_job.keyed.obsolete_folders() == []
        and restarted_job.keyed.read().count() == 20_000
    )
