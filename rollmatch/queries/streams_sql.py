"""DuckDB SQL reference queries for the final state of each streaming job."""

from rollmatch.enrolment import CORE_FIELDS, NUMBER
from rollmatch.queries.common_sql import lowercase_sql, parse_date_sql, with_ctes
from rollmatch.queries.loading_sql import clean_columns
from rollmatch.queries.matching_sql import INCOMING_PAIRS, union_with_register_sql
from rollmatch.queries.quality_sql import CONFUSION_COUNTS

EDITED_RECORDS = with_ctes(f"""
SELECT c.rec_no, c.n_changes, c.change_id AS last_change_id, c.op = 'delete' AS is_deleted,
       {clean_columns([NUMBER, *CORE_FIELDS], "kept")}
FROM latest_changes c
LEFT JOIN latest_changes kept ON kept.rec_no = c.rec_no AND kept.op <> 'delete'
""")

DAILY_INTAKE = with_ctes(f"""
SELECT changed_at::DATE AS change_date, if(rtrim(inep, ' ') <> '', inep, '') AS inep,
       count(*) FILTER (op = 'insert') AS n_inserts, count(*) FILTER (op = 'update') AS n_updates,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS n_late,
       count(*) FILTER ({lowercase_sql("nome")} IS NULL OR {lowercase_sql("sexo")} IS NULL
           OR {lowercase_sql("m_name")} IS NULL OR {parse_date_sql("birth_date")} IS NULL) AS n_incomplete
FROM single_changes WHERE op <> 'delete' GROUP BY 1, 2
""")

ARRIVAL_WARNINGS = with_ctes(
    f"""
    SELECT own_id AS change_id, record_id AS rec_no, match_id, p
    FROM {INCOMING_PAIRS} WHERE p > 0.7 AND new_number""",
    register=union_with_register_sql(
        "single_changes WHERE op <> 'delete'", "change_id"
    ),
)

DOUBLE_ENTRIES = with_ctes(
    """
    SELECT left_change_id, right_change_id, p, new_number FROM (
        SELECT left_id AS left_change_id, right_id AS right_change_id, p,
               lower(a.matricula) IS DISTINCT FROM lower(b.matricula) AS new_number,
               a.record_id <> b.record_id AS two_records,
               abs(epoch_us(a.changed_at) - epoch_us(b.changed_at)) / 3600e6 AS hours_apart
        FROM scored JOIN register a ON a.rec_no = left_id JOIN register b ON b.rec_no = right_id
        OFFSET 0)
    WHERE p > 0.5 AND two_records AND hours_apart <= 24""",
    register="""(
        SELECT * REPLACE (change_id AS rec_no), rec_no AS record_id
        FROM single_changes WHERE op = 'insert')""",
)

CURRENT_REPORT = with_ctes(
    "SELECT anchor_id, rec_no, score FROM reported", "changed_register"
)

WEEKLY_AGREEMENT = with_ctes(f"""
SELECT date_trunc('week', labelled_at)::DATE AS week_start, {CONFUSION_COUNTS("is_link")}
FROM judged GROUP BY 1
""")
