"""DuckDB reference SQL for the field queries that have an exact expected result."""

from rollmatch.enrolment import PERSONAL_FIELDS
from rollmatch.queries.common_sql import (
    date_distance_sql,
    fold_text_sql,
    lowercase_sql,
    text_distance_sql,
    parse_date_sql,
    with_ctes,
)

_FIELD_NAMES = str(list(PERSONAL_FIELDS))
_field_values_sql = (
    "[" + ", ".join("{0}." + name for name in PERSONAL_FIELDS) + "]"
).format

_PAIRED_CELLS = f"""(
    SELECT left_id, right_id, answer, unnest({_FIELD_NAMES}) AS field,
           unnest({_field_values_sql("a")}) AS l, unnest({_field_values_sql("b")}) AS r
    FROM training JOIN enrolments a ON a.rec_no = left_id JOIN enrolments b ON b.rec_no = right_id
)"""

# One row per record and personal field, with its school and normalized value.
FOLDED_CELLS = f"""(
    SELECT if(rtrim(inep, ' ') <> '', inep, '') AS inep, field, {fold_text_sql("cell")} AS v
    FROM (SELECT inep, unnest({_FIELD_NAMES}) AS field, unnest({_field_values_sql("e")}) AS cell FROM enrolments e)
)"""

FIELD_PROFILE = f"""
SELECT inep, field, sum(n)::BIGINT AS n_records,
       coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS n_blank, count(v) AS n_values,
       first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM (SELECT inep, field, v, count(*) AS n FROM {FOLDED_CELLS} GROUP BY ALL) GROUP BY inep, field
"""

FIELD_DISTANCES = with_ctes(f"""
SELECT left_id, right_id, field, answer,
       coalesce(measured, (field IN ('nome', 'sexo'))::DOUBLE) AS distance,
       measured IS NULL AS is_missing
FROM (SELECT *, if(field = 'birth_date', {date_distance_sql(parse_date_sql("l"), parse_date_sql("r"))},
                   {text_distance_sql(lowercase_sql("l"), lowercase_sql("r"))}) AS measured
      FROM {_PAIRED_CELLS})
""")

FIELD_AGREEMENT = with_ctes(f"""
SELECT field, count(equal) FILTER (answer = 'match') AS match_filled,
       count(*) FILTER (answer = 'match' AND equal) AS match_equal,
       count(equal) FILTER (answer = 'distinct') AS distinct_filled,
       count(*) FILTER (answer = 'distinct' AND equal) AS distinct_equal,
       ((match_equal + 1) / (match_filled + 2)) / ((distinct_equal + 1) / (distinct_filled + 2))
           AS evidence
FROM (SELECT unnest({_FIELD_NAMES}) AS field)
LEFT JOIN (SELECT field, answer, {fold_text_sql("l")} = {fold_text_sql("r")} AS equal FROM {_PAIRED_CELLS})
    USING (field)
GROUP BY field
""")

IDENTICAL_RECORDS = f"""
SELECT rec_no, min(rec_no) OVER w AS first_id, count(*) OVER w AS group_size,
       lower(matricula) IS DISTINCT FROM first_value(lower(matricula)) OVER (w ORDER BY rec_no)
           AS new_number
FROM enrolments WHERE {fold_text_sql("nome")} IS NOT NULL
WINDOW w AS (PARTITION BY {fold_text_sql("nome")}, {fold_text_sql("sexo")}, {fold_text_sql("m_name")},
                          {parse_date_sql("birth_date")})
QUALIFY group_size > 1
"""

SHARED_DOCUMENTS = f"""
SELECT field, regexp_replace(cell, '[^0-9]', '', 'g') AS digits, count(*) AS n_records,
       count(DISTINCT {lowercase_sql("matricula")}) AS n_numbers,
       count(DISTINCT {fold_text_sql("nome")}) AS n_names, min(rec_no) AS first_id
FROM enrolments UNPIVOT (cell FOR field IN (cpf, nis, sus))
WHERE regexp_matches(cell, '[1-9]') GROUP BY 1, 2 HAVING n_numbers > 1
"""
