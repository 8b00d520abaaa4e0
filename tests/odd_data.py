"""Copies of a dataset with edge-case rows added, or with empty input tables.

All people, numbers and malformed lines here are synthetic test data.
"""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rollmatch.enrolment import ENROLMENT_SCHEMA
from rollmatch.sources.dataset import SCHEMAS

FIRST_ID = 9_000_000_000
EXTENDED_TABLES = ("enrolments", "export_lines", "enrolment_changes", "pair_labels")

BASE_RECORD = {
    "ano": 2020,
    "inep": "99000001",
    "matricula": "A1",
    "nome": "ZULÁRIA DA BRETELO",
    "birth_date": "03/04/2011",
    "sexo": "FEM",
    "m_name": "FLORUSA BRETELO",
    "p_name": "GRUDIMAR BRETELO",
    "cpf": "012.345-6",
}
VARIANTS = [
    {},
    {},
    {"matricula": "a1", "nome": "zulária da bretelo", "birth_date": " 3/4/2011 "},
    {"matricula": "A2", "inep": "99000002", "cpf": "0123456"},
    {"matricula": None, "inep": "  ", "ano": None},
    {"matricula": None, "inep": None, "nome": "ZULARIA DA BRETELO  "},
    {"matricula": "", "birth_date": "31/02/2011"},
    {"matricula": "A3", "birth_date": "31/02/2011", "p_name": "XELTON PALMONTE"},
    {"matricula": "A4", "birth_date": "01/01/0000", "m_name": " "},
    {"matricula": "A5", "nome": " BRETELO  ZULÁRIA DA DA"},
    {"matricula": "A6", "nome": "ZULÁRIA\tDA BRETELO"},
    {"matricula": "A7", "nome": "ZULÁRIA DA BRETELO \U0001d400", "sexo": ""},
    {"matricula": "A8", "nome": "ZULÁRIA DA BRETELO " + "OBSERVAÇÃO LONGA " * 150},
    {"matricula": "B1", "nome": None},
    {"matricula": "B2", "nome": None},
    {"matricula": "B3", "nome": "Z", "birth_date": "1/1/0001"},
    {"matricula": "B4", "nome": "QY", "birth_date": "10/10/1582"},
    {"matricula": "B5", "nome": "A|B C", "m_name": "D"},
    {"matricula": "B6", "nome": "A C", "m_name": "B|D"},
    {
        "matricula": "B7",
        "nome": "SEM CHAVE",
        "birth_date": None,
        "sexo": None,
        "m_name": None,
    },
    {
        "matricula": "B8",
        "nome": "SEM CHAVE",
        "birth_date": None,
        "sexo": None,
        "m_name": None,
    },
    dict.fromkeys(BASE_RECORD),
]


def _build_csv_line(rec_no, **overrides):
    values = {**BASE_RECORD, "rec_no": rec_no, **overrides}
    return ",".join(str(values.get(name, "")) for name in ENROLMENT_SCHEMA.columns)


def _build_export_lines():
    lines = [
        "﻿" + ",".join(ENROLMENT_SCHEMA.columns),
        "",
        _build_csv_line(FIRST_ID),
        _build_csv_line(FIRST_ID + 100, matricula="C1"),
        _build_csv_line(FIRST_ID + 100, matricula="C1"),
        _build_csv_line(f"00{FIRST_ID + 101}"),
        _build_csv_line(FIRST_ID + 101),
        _build_csv_line(" -12 ", ano=" 02025 ", rpa="2147483648", address='RUA "A'),
        _build_csv_line(
            FIRST_ID + 102, ano="20.5", rpa=" ", bairro="É" * 24, compl="É" * 23
        ),
        _build_csv_line(FIRST_ID + 103, address='"RUA A, 5"'),
        _build_csv_line("9223372036854775808"),
        _build_csv_line("+5"),
        ",".join(ENROLMENT_SCHEMA.columns),
        "",
    ]
    return [
        {
            "line_id": FIRST_ID + n,
            "file_name": "odd.csv",
            "line_no": n,
            "line_text": line,
        }
        for n, line in enumerate(lines, 1)
    ]


def _build_changes():
    # Daylight saving time starts the following night in the test session's time zone.
    noon = datetime(2025, 3, 8, 12)
    day = timedelta(hours=24)
    microsecond = timedelta(microseconds=1)
    events = [
        ("insert", FIRST_ID + 200, noon, day, BASE_RECORD),
        (
            "insert",
            FIRST_ID + 201,
            noon + day,
            day + microsecond,
            {**BASE_RECORD, "matricula": "D1"},
        ),
        (
            "insert",
            FIRST_ID + 202,
            noon + day + microsecond,
            microsecond,
            {**BASE_RECORD, "inep": " "},
        ),
        (
            "insert",
            FIRST_ID + 202,
            noon + day + microsecond,
            microsecond,
            {**BASE_RECORD, "matricula": None},
        ),
        ("insert", FIRST_ID + 200, noon + 2 * day, microsecond, {"nome": "SEM CHAVES"}),
        ("delete", FIRST_ID, noon, microsecond, {}),
        ("update", FIRST_ID, noon - day, 30 * day, BASE_RECORD),
        ("delete", FIRST_ID + 3, noon, microsecond, {}),
        (
            "update",
            FIRST_ID + 3,
            noon + microsecond,
            microsecond,
            {**BASE_RECORD, "nome": "OUTRA PESSOA"},
        ),
        ("update", FIRST_ID + 13, noon, microsecond, BASE_RECORD),
        ("update", FIRST_ID + 203, noon, microsecond, {}),
        ("delete", FIRST_ID + 204, noon, microsecond, {}),
    ]
    rows = [
        {**values, "change_id": FIRST_ID + n, "op": op, "rec_no": rec_no}
        | {"changed_at": changed_at, "received_at": changed_at + delay}
        for n, (op, rec_no, changed_at, delay, values) in enumerate(events)
    ]
    return rows + rows[:2]


def _labels():
    labels = [
        (0, 1, "distinct", 1),
        (1, 0, "match", 2),
        (1, 2, "match", 2),
        (2, 0, "distinct", 2),
        (3, 4, "match", 3),
        (3, 4, "unsure", 3),
        (5, 13, "match", 9),
        (5, 13, "distinct", 1),
        (12, 21, "distinct", 4),
        (6, 6, "match", 12),
        (7, 999, "match", 4),
    ]
    rows = [
        {
            "label_id": FIRST_ID + n,
            "left_id": FIRST_ID + left,
            "right_id": FIRST_ID + right,
        }
        | {
            "answer": answer,
            "round_no": round_no,
            "labelled_at": datetime(2025, 3, 2 + n, 23, 59),
        }
        for n, (left, right, answer, round_no) in enumerate(labels)
    ]
    return rows + rows[:3]


def write_edge_case_dataset(source: str, target: Path) -> str:
    records = [
        {**BASE_RECORD, **variant, "rec_no": FIRST_ID + n}
        for n, variant in enumerate(VARIANTS)
    ]
    records.append({**BASE_RECORD, "rec_no": -7, "matricula": "A9", "sexo": "F"})
    extra_rows = dict(
        zip(
            EXTENDED_TABLES,
            (records, _build_export_lines(), _build_changes(), _labels()),
        )
    )
    for name in SCHEMAS:
        source_table = pq.read_table(f"{source}/{name}.parquet")
        extra_table = pa.Table.from_pylist(
            extra_rows.get(name, []), source_table.schema
        )
        pq.write_table(
            pa.concat_tables([extra_table, source_table]), target / f"{name}.parquet"
        )
    return str(target)


def write_empty_dataset(source: str, target: Path) -> str:
    for name in SCHEMAS:
        source_table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(
            source_table[:0] if name in EXTENDED_TABLES else source_table,
            target / f"{name}.parquet",
        )
    return str(target)
