"""Tests that small batches shuffle and rewrite only a small part of large lookup tables."""

from pathlib import Path

import pytest

from rollmatch.operators import joins
from rollmatch.sources.keyed_tables import KeyedTable
from rollmatch.streaming.matching import LiveReport
from tests.support import MODEL, to_multiset, count_shuffled_rows, settings


@pytest.mark.parametrize("listed_keys", [0, joins.LISTED_KEYS])
def test_key_lookup_shuffles_few_unmatched_rows(
    spark, tmp_path, monkeypatch, listed_keys
):
    monkeypatch.setattr(joins, "LISTED_KEYS", listed_keys)
    keyed_table = KeyedTable(spark, str(tmp_path), ["rec_no"])
    keyed_table.replace(spark.range(5_000).toDF("rec_no"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = keyed_table.matching(
            spark.range(0, 5_000, 50).selectExpr("int(id) rec_no")
        )
        assert count_shuffled_rows(actual) < 400
    assert to_multiset(actual) == to_multiset((n,) for n in range(0, 5_000, 50))


def test_key_set_splits_rows_exactly_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_CELLS", 3)
    df = spark.range(300).selectExpr("id", "nullif(string(id), '0') code")
    key_set = joins.KeySet(df, df.where("id < 60").select("code"), 60)
    assert sorted(row.id for row in key_set.rows_inside().collect()) == [*range(1, 60)]
    assert sorted(row.id for row in key_set.rows_outside().collect()) == [
        0,
        *range(60, 300),
    ]


def test_finds_cross_batch_duplicates_without_rewriting_register_keys(spark, tmp_path):
    # Synthetic pupils with hashes as names; the last two records are duplicates.
    records = spark.range(12).selectExpr(
        "id rec_no",
        "md5(string(least(id, 10))) nome",
        "'1/2/2010' birth_date",
        "'f' sexo",
        "sha1(string(least(id, 10))) m_name",
        "string(id) matricula",
        "'insert' op",
        "timestamp_ntz'2025-01-01 00:00:00' changed_at",
        "id change_id",
    )
    job = LiveReport(records.where("rec_no < 10"), MODEL, str(tmp_path))
    original_files = set(Path(job.keys.path).rglob("*.parquet"))
    for rec_no in (10, 11):
        job.store(job.prepare(records.where(f"rec_no = {rec_no}")), f"batch{rec_no}")
    assert to_multiset(job.result().select("anchor_id", "rec_no")) == to_multiset(
        [(10, 11)]
    )
    assert original_files and original_files == set(
        Path(job.keys.path).rglob("*.parquet")
    )
