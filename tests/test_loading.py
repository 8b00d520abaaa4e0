"""Tests for the export file reader and load jobs. The malformed lines are synthetic."""

from rollmatch.layout import TableSchema
from rollmatch.operators.cleaning import clean_records, clean_values
from rollmatch.plans.loading import append_export, load_export
from rollmatch.sources.export_files import read_export
from rollmatch.sources.tables import StoredTable
from tests.support import SMALL_LAYOUT, to_multiset, settings, table, write_csv


def write_export_files(directory):
    write_csv(
        directory / "a.csv",
        ["1,2020,ÍRIS  D ,  ,X", "", "2,x, ,,", "3,1,A,B,C", '4,1,"A,B",,'],
    )
    write_csv(
        directory / "b.csv", ["003,1,A,B,C", "2,x, ,,", "rec_no,year,name,code,note"]
    )
    write_csv(directory / "c.csv", ['5, 07 ,"CONCEIÇÃO,0042,'])
    return str(directory)


def test_load_cleans_quarantines_and_flags_records(spark, tmp_path):
    source = write_export_files(tmp_path / "in")
    for _ in range(2):
        loaded = load_export(spark, source, f"{tmp_path}/out", SMALL_LAYOUT)
    assert to_multiset(loaded.clean) == to_multiset(
        [
            (1, "2020", "íris  d ", "  "),
            (2, None, None, ""),
            (5, "7", '"conceição', "0042"),
        ]
    )
    assert loaded.raw.where("rec_no = 1").first() == (1, 2020, "ÍRIS  D ", "  ", "X")
    assert to_multiset(
        loaded.quarantine.select("file_name", "line_no", "reason")
    ) == to_multiset(
        [
            ("a.csv", 3, "field_count"),
            ("a.csv", 5, "key_conflict"),
            ("a.csv", 6, "field_count"),
            ("b.csv", 2, "key_conflict"),
            ("b.csv", 4, "bad_key"),
        ]
    )
    assert to_multiset(
        loaded.flagged_values.select("column_name", "problem", "conformed")
    ) == to_multiset(
        [("year", "bad_integer", None)] * 2 + [("name", "too_wide", '"CONCEIÇ')]
    )


def test_values_are_truncated_when_enabled(spark, tmp_path):
    loaded = load_export(
        spark,
        write_export_files(tmp_path / "in"),
        f"{tmp_path}/out",
        SMALL_LAYOUT,
        True,
    )
    assert loaded.clean.where("rec_no = 5").first().name == '"conceiç'


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        write_csv(tmp_path / name, [str(line_no) for line_no in range(2, 2001)])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        lines = read_export(spark, str(tmp_path)).collect()
    assert len({line.line_id for line in lines}) == 4000
    assert all(
        line.line_text == str(line.line_no) for line in lines if line.line_no != 1
    )


def test_appends_only_exports_without_violations(spark, tmp_path):
    layout = TableSchema({"rec_no": "bigint"}, {"name": None})
    register = StoredTable(spark, f"{tmp_path}/register")
    register.replace(table(spark, [(1, "a")], layout.schema))
    for name, lines, violating_ids in [
        ("bad", ["1,b", "2,c"], [1]),
        ("good", ["3,d"], []),
    ]:
        write_csv(tmp_path / name, lines)
        violations = append_export(
            read_export(spark, f"{tmp_path}/{name}"), register, layout
        )
        assert [row.rec_no for row in violations.collect()] == violating_ids
    assert to_multiset(register.read()) == to_multiset([(1, "a"), (3, "d")])


def test_cleaning_is_idempotent(spark):
    rows = [(1, 5, " ", " ", "N"), (2, None, "ΟΔΟΣ İ\t", None, "")]
    raw = table(spark, rows, SMALL_LAYOUT.schema)
    clean = clean_records(raw, SMALL_LAYOUT)
    assert to_multiset(clean) == to_multiset(
        [(1, "5", None, " "), (2, None, "ΟΔΟΣ İ\t".lower(), None)]
    )
    assert to_multiset(clean_values(clean, SMALL_LAYOUT)) == to_multiset(clean)
