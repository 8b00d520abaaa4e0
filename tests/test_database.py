"""Tests that database tables preserve key constraints and data across failures, interruptions and retries."""

from contextlib import contextmanager
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id
from rollmatch.operators.blocking import block_keys
from rollmatch.operators.constraints import KeyViolation
from rollmatch.session import MissingSetting
from rollmatch.sources.database import Database
from tests.support import Stopped, to_multiset, people, settings, table

SCHEMA = "rec_no bigint, name string"


@pytest.fixture
def database(spark):
    """Return an embedded database, configured through the session's JDBC URL."""
    url = Database.from_session(spark, embedded_if_unset=True).options["url"]
    with settings(spark, {"spark.rollmatch.jdbc.url": url}):
        return Database.from_session(spark)


def test_database_round_trip_is_lossless(spark, database):
    rows = [
        (-(2**63), None),
        (0, ""),
        (5, "ação \t "),
        (2**63 - 1, "é\U0001d400" * 40_000),
    ]
    for _ in range(2):
        database.replace_table(table(spark, rows[:2], SCHEMA), "people")
    database.append_table(table(spark, rows[2:], SCHEMA), "people")
    assert to_multiset(database.read_table("people")) == to_multiset(rows)


def test_append_is_idempotent_on_batch_or_task_retry(spark, database, monkeypatch):
    original_insert = Database.insert
    retries = iter([True])
    first_df, second_df = (
        table(spark, [(rec_no, "x")], SCHEMA) for rec_no in (1, None)
    )

    def insert_twice_on_first_call(self, df, name):
        original_insert(self, df, name)
        if next(retries, False):
            original_insert(self, df, name)

    monkeypatch.setattr(Database, "insert", insert_twice_on_first_call)
    for df, batch_name in [(first_df, "a"), (first_df, "a"), (second_df, "b")]:
        database.append_table(df, "people", batch_name)
    assert to_multiset(database.read_table("people")) == to_multiset(
        [(1, "x"), (None, "x")]
    )
    database.replace_table(first_df.limit(0), "people")
    database.append_table(first_df, "people", "a")
    assert to_multiset(database.read_table("people")) == to_multiset([(1, "x")])


def test_jdbc_read_partitions_are_balanced_for_skewed_ids(spark, database):
    database.replace_table(
        spark.range(800).selectExpr("id + id div 700 * 1000000 rec_no"), "runs"
    )
    partition_sizes = (
        database.read_table("runs").groupBy(spark_partition_id()).count().collect()
    )
    assert (
        sum(n for _, n in partition_sizes) == 800
        and max(n for _, n in partition_sizes) <= 110
    )


def test_insert_error_fails_the_job(spark, database):
    database.replace_table(table(spark, [(1,)], "rec_no int"), "narrow")
    with pytest.raises(Exception, match="outside the range"):
        database.append_table(table(spark, [(2**40,)], "rec_no bigint"), "narrow")


def test_jdbc_url_is_required(spark):
    with pytest.raises(MissingSetting):
        Database.from_session(spark)


@pytest.mark.parametrize("prefix", ["", "file:", "file://", "file://localhost"])
def test_embedded_database_accepts_local_paths_and_file_uris(spark, tmp_path, prefix):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "rollmatch.session.shared_folder", lambda _: f"{prefix}{tmp_path}"
        )
        database = Database.from_session(spark, embedded_if_unset=True)
    database.replace_table(table(spark, [(1, "x")], SCHEMA), "people")
    assert to_multiset(database.read_table("people")) == to_multiset([(1, "x")])
    assert len(list(tmp_path.glob("*/service.properties"))) == 1


@pytest.fixture
def transactions(monkeypatch):
    """Record the row count of each inserted partition and each statement in a driver transaction."""
    row_counts = []
    original_insert = Database.insert
    original_transaction = Database.transaction

    def insert_spy(self, df, name):
        row_counts.extend(
            n for _, n in df.groupBy(spark_partition_id()).count().collect()
        )
        original_insert(self, df, name)

    @contextmanager
    def transaction_spy(self):
        with original_transaction(self) as execute:
            yield lambda statement: row_counts.append(execute(statement))

    monkeypatch.setattr(Database, "insert", insert_spy)
    monkeypatch.setattr(Database, "transaction", transaction_spy)
    return row_counts


def fail_at_row(first_row):
    def on_chunk(chunk):
        if chunk.first_row >= first_row:
            raise Stopped

    return on_chunk


def list_table_names(database):
    tables_df = database.scan(
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') own"
    )
    return {name.lower() for (name,) in tables_df.collect()}


def test_append_rejects_changed_batch_rows_and_invalid_batch_name(spark, database):
    database.append_table(table(spark, [(1, "x")], SCHEMA), "people", "a")
    with pytest.raises(ValueError, match="other rows"):
        database.append_table(table(spark, [(1, "x")] * 3, SCHEMA), "people", "a")
    with pytest.raises(ValueError, match="batch name"):
        database.append_table(table(spark, [(1, "x")], SCHEMA), "people", "it's")


def test_failed_replace_preserves_existing_table(spark, database):
    database.replace_table(table(spark, [(1, "kept")], SCHEMA), "app.people")
    with pytest.raises(KeyViolation):
        database.replace_table(table(spark, [(2, "a"), (2, "b")], SCHEMA), "app.people")
    with pytest.raises(Exception, match="cannot accept a NULL"):
        database.replace_table(table(spark, [(None, "a")], SCHEMA), "app.people")
    for rec_no in ("1", "NULL"):
        with pytest.raises(KeyViolation):
            database.execute(
                f"INSERT INTO people VALUES ({rec_no}, 'from another program')"
            )
    assert to_multiset(database.read_table("people")) == to_multiset([(1, "kept")])
    assert list_table_names(database) == {"people"}


def test_string_key_constraint_uses_exact_match_at_any_length(spark, database):
    long_name = "é" * 50_000
    rows = [(1, name) for name in ("a", "A", "á", "a ", "", long_name, long_name + "!")]
    database.replace_table(table(spark, rows, SCHEMA), "names", ["rec_no", "name"])
    new_rows = [(0, "a"), (0, "b"), (1, "b"), (1, long_name), (2, "a")]
    with pytest.raises(KeyViolation):
        replace(database, chunk_rows=2).append_table(
            table(spark, new_rows, SCHEMA), "names"
        )
    assert to_multiset(database.read_table("names")) == to_multiset(rows + new_rows[:2])


def test_exists_returns_false_for_missing_table_and_propagates_other_errors(database):
    assert not database.exists("nowhere") and not database.exists("no_schema.nowhere")
    with pytest.raises(Py4JJavaError, match="Syntax error"):
        database.exists("no such-name")
