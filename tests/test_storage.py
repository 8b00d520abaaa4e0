"""Tests that table storage is resilient to interrupted writes and replayed batches."""

import random
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import assert_true, col, input_file_name

from rollmatch import session
from rollmatch.operators.constraints import KeyViolation, find_key_violations
from rollmatch.sources.keyed_tables import BUCKETS_SETTING, KeyedTable
from rollmatch.sources.tables import StoredTable
from tests.support import Stopped, to_multiset, settings, fail_on_table_write, table

SCHEMA = "rec_no bigint, name string"


def test_failed_write_preserves_previous_version(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path))
    stored.replace(spark.range(3))
    failing_df = spark.range(100).where(assert_true(col("id") < 90).isNull())
    with pytest.raises(Exception, match="is not true"):
        stored.replace(failing_df)
    with pytest.raises(KeyViolation):
        stored.replace(spark.range(5).union(spark.range(1)), unique=["id"])
    assert StoredTable(spark, str(tmp_path)).read().count() == 3


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path))
    snapshot_df = stored.replace(spark.range(3))
    stored.replace(spark.range(5))
    assert (
        snapshot_df.count(),
        stored.read().count(),
        len(stored.obsolete_folders()),
    ) == (3, 5, 1)


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    stored = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        stored.read()
    for batch_id in ("a", "b", "a"):
        stored.append(spark.range(2), batch_id)
    assert stored.read().count() == 4


@pytest.mark.parametrize("n_buckets", ["1", "16"])
def test_upserts_and_deletes(spark, tmp_path, n_buckets):
    stored = KeyedTable(spark, str(tmp_path), ["rec_no"])
    with settings(spark, {BUCKETS_SETTING: n_buckets}):
        stored.replace(table(spark, [(1, "a"), (2, "b"), (3, "c")], SCHEMA))
    stored.upsert(
        table(spark, [(2, None), (4, "d")], SCHEMA), table(spark, [(1,), (2,)], SCHEMA)
    )
    stored.upsert(
        table(spark, [(1, "back")], SCHEMA), table(spark, [(4,), (9,)], SCHEMA), "last"
    )
    stored.upsert(table(spark, [(1, "replayed")], SCHEMA), batch="last")
    reopened = KeyedTable(spark, str(tmp_path), ["rec_no"])
    assert to_multiset(reopened.read()) == to_multiset(
        [(1, "back"), (2, None), (3, "c")]
    )


def test_append_is_exactly_once_across_failures_and_replays(spark, tmp_path):
    for batch_id in range(9):
        batch_df = spark.range(batch_id, batch_id + 1)
        log = StoredTable(spark, f"{tmp_path}/log")
        with fail_on_table_write("log", completed=batch_id % 2 == 0), pytest.raises(
            Stopped
        ):
            log.append(batch_df, str(batch_id))
        assert to_multiset(log.append(batch_df, str(batch_id))) == to_multiset(
            [(batch_id,)]
        )
    assert to_multiset(StoredTable(spark, log.path).read()) == to_multiset(
        spark.range(9)
    )


def test_keyed_table_matches_reference_dict_across_failures_and_replays(
    spark, tmp_path
):
    rng, expected = random.Random(0), {}
    for step in range(5):
        stored = KeyedTable(spark, f"{tmp_path}/keyed", ["rec_no"])
        upserts = dict.fromkeys(rng.sample(range(12), 4 if step < 4 else 0), str(step))
        deletes = rng.sample(range(12), 4 if step < 4 else 12)
        args = (
            table(spark, upserts.items(), SCHEMA),
            table(spark, zip(deletes), SCHEMA),
            str(step),
        )
        with fail_on_table_write("keyed", completed=step % 2 == 0), pytest.raises(
            Stopped
        ):
            stored.upsert(*args)
        assert step % 2 == 0 or to_multiset(stored.read()) == to_multiset(
            expected.items()
        )
        stored.upsert(*args)
        expected = {
            key: name for key, name in expected.items() if key not in deletes
        } | upserts
        assert to_multiset(stored.read()) == to_multiset(expected.items())
    assert not expected and stored.read().columns == ["rec_no", "name"]
    assert len(stored.obsolete_folders()) == len(list(Path(stored.path).iterdir())) - 1


def test_small_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    stored = KeyedTable(spark, str(tmp_path), ["rec_no"])
    with settings(spark, {BUCKETS_SETTING: "20"}):
        base_df = stored.replace(
            spark.range(5_000).selectExpr("id rec_no", "md5(string(id)) name")
        )
    stored.upsert(
        table(spark, [(1, "new")], SCHEMA), table(spark, [(0,)], "rec_no int")
    )
    df = KeyedTable(spark, str(tmp_path), ["rec_no"]).read()
    assert (
        len(df.inputFiles()) == 20
        and len({*df.inputFiles()} - {*base_df.inputFiles()}) <= 2
    )
    assert (
        to_multiset(df.where("rec_no <= 1")) == to_multiset([(1, "new")])
        and df.count() == 4_999
    )
    assert stored.obsolete_folders() == []


def test_skewed_bucket_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) block", "id rec_no"
    )
    stored = KeyedTable(spark, str(tmp_path), ["block", "rec_no"])
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}):
        stored.replace(skewed_df)
    assert (
        len(
            stored.read()
            .where("block = 0")
            .groupBy(input_file_name())
            .count()
            .collect()
        )
        > 1
    )


def test_null_and_duplicate_keys_are_violations(spark):
    df = table(spark, [(1,), (1,), (2,), (None,)], SCHEMA)
    assert to_multiset(find_key_violations(df, ["rec_no"])) == to_multiset(
        [(1, 2), (None, 1)]
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert session.scratch_folder(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_must_be_configured_on_a_cluster():
    cluster_spark = Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(session.MissingSetting):
        session.shared_folder(cluster_spark)
