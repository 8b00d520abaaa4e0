"""DuckDB reference SQL for the labelling queries that have an exact expected result."""

from rollmatch.enrolment import CORE_FIELDS
from rollmatch.queries.common_sql import with_ctes
from rollmatch.queries.loading_sql import clean_columns

MERGED_LABELS = with_ctes("""
SELECT left_id, right_id, s.answer, s.round_no, s.label_id, count(*) AS n_answers,
       count(DISTINCT l.answer) > 1 AS changed
FROM standing s JOIN single_labels l USING (left_id, right_id) GROUP BY ALL
""")

TRAINING_RECORDS = with_ctes(f"""
SELECT left_id, right_id, answer, round_no,
       {clean_columns(CORE_FIELDS, "a", "left_")}, {clean_columns(CORE_FIELDS, "b", "right_")}
FROM training JOIN enrolments a ON a.rec_no = left_id JOIN enrolments b ON b.rec_no = right_id
""")

LABEL_READINESS = with_ctes("""
SELECT round_no,
       count(*) FILTER (answer = 'match') AS n_match,
       count(*) FILTER (answer = 'distinct') AS n_distinct,
       count(*) FILTER (answer = 'unsure') AS n_unsure,
       count(*) FILTER (first_no = round_no) AS n_new,
       n_match >= 10 AND n_distinct >= 10 AS ready
FROM (SELECT DISTINCT round_no FROM pair_labels)
LEFT JOIN (
    SELECT r.round_no, min(l.round_no) AS first_no,
           arg_max(answer, [l.round_no, label_id]) AS answer
    FROM (SELECT DISTINCT round_no FROM pair_labels) r
    JOIN single_labels l ON l.round_no <= r.round_no
    WHERE left_id IN (SELECT rec_no FROM enrolments) AND right_id IN (SELECT rec_no FROM enrolments)
    GROUP BY r.round_no, left_id, right_id) USING (round_no)
GROUP BY round_no
""")

LABEL_CONTRADICTIONS = with_ctes("""
SELECT left_id, right_id, label_id, a.component_id AS group_id,
       (SELECT count(*) FROM label_components WHERE component_id = a.component_id) AS group_size
FROM training
JOIN label_components a ON a.rec_no = left_id
JOIN label_components b ON b.rec_no = right_id
WHERE answer = 'distinct' AND a.component_id = b.component_id
""")

UNCERTAIN_PAIRS = with_ctes("""
SELECT (row_number() OVER (ORDER BY abs(round(p * 1e6) - 500000), left_id, right_id))::INTEGER
           AS place,
       left_id, right_id, p, a.nome AS left_nome, b.nome AS right_nome
FROM scored ANTI JOIN standing USING (left_id, right_id)
JOIN enrolments a ON a.rec_no = left_id JOIN enrolments b ON b.rec_no = right_id
QUALIFY place <= 100
""")
