"""DuckDB reference SQL for the loading queries."""

from collections.abc import Iterable

from rollmatch.enrolment import ENROLMENT_SCHEMA, PERSONAL_FIELDS
from rollmatch.queries.common_sql import (
    RAW_COLUMNS,
    parse_integer_sql,
    lowercase_sql,
    with_ctes,
)


def clean_columns(columns: Iterable[str], table: str = "", prefix: str = "") -> str:
    """Return a SQL select list that cleans the given columns."""
    select_exprs = []
    for name in columns:
        expr = f"{table}.{name}" if table else name
        if name in ENROLMENT_SCHEMA.nullified:
            expr = lowercase_sql(expr)
        elif name not in ("rec_no", "rpa"):
            expr = f"lower({expr}::VARCHAR)"
        select_exprs.append(f"{expr} AS {prefix}{name}")
    return ", ".join(select_exprs)


_DECLARED_COLUMNS = ", ".join(
    f"({position}, '{name}', {ENROLMENT_SCHEMA.widths.get(name) or 'NULL'})"
    for position, name in enumerate(ENROLMENT_SCHEMA.columns, 1)
)

CLEAN_REGISTER = (
    f"SELECT {clean_columns(ENROLMENT_SCHEMA.clean_columns)} FROM enrolments"
)

MATCH_RECORDS = f"SELECT rec_no, {clean_columns(PERSONAL_FIELDS)} FROM enrolments"

REFUSED_LINES = with_ctes("""
SELECT line_id, file_name, line_no, line_text, n_fields,
       CASE WHEN n_fields <> 38 THEN 'field_count'
            WHEN line_key IS NULL THEN 'bad_key'
            ELSE 'key_conflict' END AS reason
FROM data_lines ANTI JOIN export_records ON rec_no = line_key
""")

SCHEMA_VIOLATIONS = with_ctes(f"""
SELECT line_id, column_name, if(width IS NULL, 'bad_integer', 'too_wide') AS problem, raw_value,
       left(raw_value, width) AS conformed
FROM (SELECT line_id, unnest(cells) AS raw_value, generate_subscripts(cells, 1) AS place
      FROM data_lines WHERE line_key IS NOT NULL)
JOIN (VALUES {_DECLARED_COLUMNS}) declared(place, column_name, width) USING (place)
WHERE length(raw_value) > width
   OR (column_name IN ('ano', 'rpa') AND rtrim(raw_value, ' ') <> ''
       AND {parse_integer_sql("raw_value", "INTEGER")} IS NULL)
""")

APPEND_VIOLATIONS = with_ctes("""
SELECT line_key AS rec_no, count(*) AS n_lines, count(DISTINCT line_text) AS n_variants,
       min(line_id) AS first_line_id, count(e.rec_no) > 0 AS in_register
FROM data_lines LEFT JOIN enrolments e ON e.rec_no = line_key
WHERE line_key IS NOT NULL
GROUP BY line_key HAVING n_lines > 1 OR in_register
""")

UPSERTED_REGISTER = with_ctes(f"""
SELECT {RAW_COLUMNS}, 'export' AS origin FROM export_records
UNION ALL
SELECT {RAW_COLUMNS}, 'register' FROM enrolments ANTI JOIN export_records USING (rec_no)
""")
