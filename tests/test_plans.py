"""Tests for physical plans: scan counts, column pruning and forbidden operators."""

import re

import pytest

from rollmatch.queries import blocking, fields, matching, similarity
from tests.support import get_physical_plan

FORBIDDEN_PLAN_NODES = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch):
    """Return a function that captures the plans of a query's checkpoints, writes and final result."""
    dataframe_cls = type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = dataframe_cls.write
    plans = []

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def write_spy(df):
        plans.append(get_physical_plan(df))
        return original_write.fget(df)

    def capture_plans(query):
        plans.append(get_physical_plan(query(spark, small_dir)))
        return "\n".join(plans)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(dataframe_cls, "write", property(write_spy))
    return capture_plans


def test_deduplication_scans_register_once(plans_of):
    plans = plans_of(matching.deduplicate_with_saved_model)
    assert len(re.findall(r"FileScan.*enrolments\.parquet", plans)) == 1
    assert not [operator for operator in FORBIDDEN_PLAN_NODES if operator in plans]


@pytest.mark.parametrize(
    "query",
    [
        matching.duplicate_totals,
        matching.link_export_to_register,
        blocking.blocking_funnel,
        similarity.similarity_blocking,
        similarity.same_school_near_names,
    ],
)
def test_plans_avoid_cross_joins_and_row_wise_python_udfs(plans_of, query):
    plans = plans_of(query)
    assert not [operator for operator in FORBIDDEN_PLAN_NODES if operator in plans]


@pytest.mark.parametrize(
    "query, columns",
    [
        (matching.duplicate_totals, "rec_no matricula nome birth_date sexo m_name"),
        (fields.shared_document_numbers, "rec_no matricula nome nis sus cpf"),
        (similarity.distinct_field_values, "nome m_name"),
    ],
)
def test_scans_prune_unused_columns(plans_of, query, columns):
    scans = " ".join(re.findall(r"FileScan parquet \[(.*?)\]", plans_of(query)))
    assert set(re.findall(r"(\w+)#", scans)) == set(columns.split())
