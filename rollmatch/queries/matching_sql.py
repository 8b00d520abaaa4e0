"""DuckDB SQL reference implementations of the matching queries that have an exact result."""

from collections.abc import Iterable

from rollmatch.enrolment import REPORTED_FIELDS
from rollmatch.model import SIMILARITY_KINDS
from rollmatch.queries.common_sql import fold_text_sql, with_scores, with_ctes
from rollmatch.queries.loading_sql import clean_columns
from rollmatch.queries.similarity_sql import SIMILARITY_BLOCKS, WORD_INDEX

_MATCH_COLUMNS = "matricula, nome, birth_date, sexo, m_name, p_name"


def union_with_register_sql(table: str, id_column: str) -> str:
    """Build SQL that unions the register (mapped to even ids) with ``table`` (odd ids)."""
    return f"""(
        SELECT 2 * rec_no::HUGEINT AS rec_no, rec_no AS own_id, rec_no AS record_id, {_MATCH_COLUMNS}
        FROM enrolments
        UNION ALL SELECT 2 * {id_column}::HUGEINT + 1, {id_column}, rec_no, {_MATCH_COLUMNS} FROM {table})"""


def covered_pairs_sql(rule_names: Iterable[str]) -> str:
    """Build SQL for pairs that satisfy all predicates of any named rule. Requires ``pieces``."""

    def predicate_pairs_sql(predicate: str) -> str:
        field, kind = predicate.split(":")
        if kind not in SIMILARITY_KINDS:
            return f"""
                SELECT DISTINCT a.rec_no AS left_id, b.rec_no AS right_id
                FROM pieces a JOIN pieces b USING (field, kind, piece)
                WHERE field = '{field}' AND kind = '{kind}' AND a.rec_no < b.rec_no"""
        terms = f"""(
            SELECT rec_no, word, weight FROM ({WORD_INDEX})
            JOIN enrolments ON field_value = {fold_text_sql(field)} WHERE field = '{field}')"""
        return f"""
            SELECT a.rec_no AS left_id, b.rec_no AS right_id
            FROM {terms} a JOIN {terms} b USING (word) WHERE a.rec_no < b.rec_no
            GROUP BY ALL HAVING round(sum(a.weight * b.weight), 6) >= {SIMILARITY_KINDS[kind]}"""

    rule_queries = (
        " INTERSECT ".join(map(predicate_pairs_sql, name.split("+")))
        for name in rule_names
    )
    return " UNION ".join(f"({query})" for query in rule_queries)


# Scored pairs over ``union_with_register_sql`` that match an incoming row to a register row with a
# different record id.
INCOMING_PAIRS = """(
    SELECT any_value(own_id) FILTER (is_incoming) AS own_id,
           any_value(record_id) FILTER (is_incoming) AS record_id,
           any_value(record_id) FILTER (NOT is_incoming) AS match_id,
           p, count(DISTINCT [lower(matricula)]) = 2 AS new_number
    FROM (SELECT *, unnest([left_id, right_id]) AS rec_no FROM scored)
    JOIN (SELECT *, rec_no % 2 <> 0 AS is_incoming FROM register) sides USING (rec_no)
    GROUP BY left_id, right_id, p
    HAVING count_if(is_incoming) = 1 AND count(DISTINCT sides.record_id) = 2)"""

PAIR_FEATURES = with_ctes("""
SELECT left_id, right_id, d_nome, d_birth_date, d_sexo, d_m_name, miss_birth_date, miss_m_name
FROM scored
""")

SCORED_PAIRS = with_ctes("SELECT left_id, right_id, p, p > 0.5 AS is_link FROM scored")

MATCH_COMPONENTS = with_ctes("""
SELECT rec_no, component_id, count(*) OVER (PARTITION BY component_id) AS component_size,
       count(*) AS n_links
FROM components JOIN neighbours USING (rec_no) GROUP BY rec_no, component_id
""")

CLUSTER_MEMBERS = with_ctes("""
SELECT *, rec_no <> anchor_id AND score > 0.7 AS confident FROM member_scores
""")

DUPLICATE_REPORT = with_ctes(f"""
SELECT anchor_id, r.rec_no, anchor_matricula, r.matricula, score,
       {clean_columns(REPORTED_FIELDS, "a", "anchor_")}, {clean_columns(REPORTED_FIELDS, "m")}
FROM reported r JOIN enrolments a ON a.rec_no = anchor_id JOIN enrolments m ON m.rec_no = r.rec_no
""")

REPORT_WITH_KEY_COUNTS = with_ctes("""
SELECT anchor_id, rec_no, anchor_matricula, matricula, score, count(*) AS n_keys
FROM reported JOIN block_keys USING (rec_no) GROUP BY ALL
""")

REPORT_WITH_SIMILAR_NAMES = with_ctes(
    "SELECT anchor_id, rec_no, anchor_matricula, matricula, score FROM reported",
    more_keys=f"SELECT [value_a, value_b]::VARCHAR, rec_no, NULL FROM ({SIMILARITY_BLOCKS})",
)

# Pairs labelled distinct get a large negative score, so any mean that includes one is too low for
# the clusters to merge.
ANSWERED_CLUSTERS = with_ctes(
    """
    SELECT c.rec_no, c.anchor_id, c.cluster_size,
           count(*) FILTER (o.anchor_id <> c.anchor_id) AS n_unmet
    FROM clusters c LEFT JOIN label_neighbours n ON n.rec_no = c.rec_no
    LEFT JOIN clusters o ON o.rec_no = n.other_id GROUP BY ALL""",
    scored=f"""
    SELECT left_id, right_id,
           CASE answer WHEN 'match' THEN 1 WHEN 'distinct' THEN -1e9 ELSE p END AS p
    FROM ({with_scores("candidates")})
    FULL JOIN ({with_ctes("SELECT * FROM training")}) USING (left_id, right_id)""",
)

DUPLICATE_TOTALS = with_ctes("""
SELECT count(*) AS n_records, count(DISTINCT anchor_id) AS n_pupils,
       count(DISTINCT anchor_id) FILTER (cluster_size > 1) AS n_clusters,
       (SELECT count(*) FROM reported) AS n_reported_pairs,
       (SELECT count(DISTINCT anchor_id) FROM reported) AS n_reported_clusters
FROM clusters
""")

BEST_REGISTER_MATCHES = with_ctes(
    f"""
    SELECT rec_no, coalesce(n_candidates, 0) AS n_candidates,
           if(p > 0.5, match_id, NULL) AS match_id, if(p > 0.5, p, NULL) AS p,
           if(p > 0.5, new_number, NULL) AS new_number
    FROM export_records LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY own_id) AS n_candidates FROM {INCOMING_PAIRS}
        QUALIFY row_number() OVER (PARTITION BY own_id ORDER BY p DESC, match_id) = 1
    ) ON own_id = rec_no""",
    register=union_with_register_sql("export_records", "rec_no"),
)
