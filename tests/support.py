"""Helpers for building small inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd

from rollmatch.enrolment import CORE_FIELDS, compared_field
from rollmatch.functions.literals import create_literal_df
from rollmatch.layout import TableSchema
from rollmatch.model import MatchModel, Predicate, Rule
from rollmatch.sources.dataset import SCHEMAS
from rollmatch.sources.tables import StoredTable

FIELDS = tuple(map(compared_field, CORE_FIELDS))
RULES = (
    Rule(1, (Predicate("nome", "first_word"), Predicate("birth_date", "full_date"))),
    Rule(2, (Predicate("nome", "each_word"), Predicate("m_name", "whole"))),
    Rule(3, (Predicate("nome", "sorted_words"), Predicate("sexo", "whole"))),
)
WEIGHTS = {
    "bias": 6.0,
    "d_nome": -20.0,
    "d_birth_date": -3.0,
    "d_sexo": -3.0,
    "d_m_name": -6.0,
    "miss_birth_date": -1.0,
    "miss_m_name": -1.0,
}
MODEL = MatchModel(FIELDS, RULES, WEIGHTS)
SMALL_LAYOUT = TableSchema(
    integers={"rec_no": "bigint", "year": "int"},
    widths={"name": 8, "code": 4, "note": None},
    nullified=("name",),
    raw_only=("note",),
    cleaned_to_text=("year",),
)


class Stopped(Exception):
    """Raised to simulate a job failure."""


def fail_on_table_write(table_name, completed=False):
    """Fail a job after it writes this table's files: before the commit, or after if ``completed``."""
    mark_complete = StoredTable._mark_complete

    def mark_complete_or_fail(stored_table, write):
        should_fail = stored_table.path.endswith(f"/{table_name}")
        if completed or not should_fail:
            mark_complete(stored_table, write)
        if should_fail:
            raise Stopped

    return patch.object(StoredTable, "_mark_complete", mark_complete_or_fail)


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_csv(path, lines):
    """Write a CSV export with a BOM, header and CRLF; the last line is terminated only if empty."""
    path.parent.mkdir(exist_ok=True)
    trailing_newline = "\r\n" if lines[-1] == "" else ""
    path.write_bytes(
        ("\r\n".join(["HEADER", *lines]) + trailing_newline).encode("utf-8-sig")
    )


def table(spark, rows, schema):
    """Create a DataFrame from rows and a schema such as ``"id bigint, name string"``."""
    return create_literal_df(
        spark, rows, **dict(column.split() for column in schema.split(", "))
    )


def people(spark, rows):
    """Create a DataFrame from tuples of ``rec_no``, the core fields and an optional ``matricula``."""
    string_columns = dict.fromkeys([*CORE_FIELDS, "matricula"], "string")
    return create_literal_df(spark, rows, rec_no="bigint", **string_columns)


def create_pair_labels(spark, match_pairs, distinct_pairs):
    """Create a labels DataFrame from matching and distinct id pairs."""
    labels = [(*pair, "match") for pair in match_pairs] + [
        (*pair, "distinct") for pair in distinct_pairs
    ]
    rows = [(label_id, *label, 1) for label_id, label in enumerate(labels)]
    schema = (
        "label_id bigint, left_id bigint, right_id bigint, answer string, round_no int"
    )
    return table(spark, rows, schema)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def _normalise_value(value):
    if isinstance(value, float):
        # The offset keeps short decimals away from the rounding boundaries.
        return round(value + 1.2345e-11, 9)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def to_multiset(rows):
    """Return the rows of a DataFrame or iterable as a multiset, rounding floats to nine decimals."""
    return Counter(
        map(_normalise_value, rows.collect() if hasattr(rows, "collect") else rows)
    )


def assert_same_as_sql(actual_df, connection, query):
    expected = connection.sql(query)
    assert actual_df.columns == list(expected.columns)
    assert to_multiset(actual_df) == to_multiset(expected.fetchall())


def area_under_roc(scores, labels):
    """Compute ROC AUC: the probability that a positive outranks a negative, with ties counting half."""
    labels = np.asarray(labels, bool)
    ranks = pd.Series(list(scores)).rank().to_numpy()
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (ranks[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def get_physical_plan(df):
    """Return the physical plan as text; after ``collect`` this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Execute a query and return the number of shuffle records written."""
    return sum_shuffle_metric(df, "shuffleRecordsWritten")


def sum_shuffle_metric(df, metric):
    """Execute a query and sum a metric across its shuffle exchanges."""
    df.collect()
    metric_by_exchange = {}
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif node_type == "ReusedExchangeExec":
            stack.append(node.child())
        elif node_type == "ShuffleExchangeExec":
            metric_by_exchange[node.id()] = node.metrics().apply(metric).value()
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
    return sum(metric_by_exchange.values())
