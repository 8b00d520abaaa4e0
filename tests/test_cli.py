"""End-to-end CLI tests, from loading CSV files to generating a report."""

import io

import pyarrow.parquet as pq
import pytest

from rollmatch.cli import main
from rollmatch.sources.tables import StoredTable
from tests.support import write_csv


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """Load the small register from CSV into a working directory and return its path."""
    root = tmp_path_factory.mktemp("cli")
    records = pq.read_table(f"{small_dir}/enrolments.parquet").to_pylist()
    lines = [
        ",".join(str(value or "").replace(",", " ") for value in r.values())
        for r in records
    ]
    write_csv(root / "export.csv", lines)
    assert main(["load", f"{root}/export.csv", f"{root}/work"]) == 0
    return f"{root}/work"


def test_load_train_and_report(spark, folder, small_dir, capsys):
    assert main(["dedupe", folder]) == 1
    assert "training needs 10 pairs" in capsys.readouterr().err

    assert main(["dedupe", folder, "--labels", f"{small_dir}/pair_labels.parquet"]) == 0
    count = StoredTable(spark, f"{folder}/report_count").read().first().n_reported_pairs
    assert count > 0 and f"{count} duplicate pairs" in capsys.readouterr().out

    assert (
        main(["stream", "doubles", f"{small_dir}/enrolment_changes.parquet", folder])
        == 0
    )
    assert "left_change_id" in capsys.readouterr().out

    assert main(["identify", folder]) == 0
    assert "pupils, 0 with an earlier id; 0 ids retired" in capsys.readouterr().out


def test_query_writes_output_to_parquet(spark, small_dir, tmp_path):
    assert (
        main(["query", "field_agreement", small_dir, "--output", f"{tmp_path}/result"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 26
