"""DuckDB SQL reference implementations of the training queries that have an exact result."""

from rollmatch.queries.common_sql import with_ctes

EVALUATED_TRAINING_PAIRS = with_ctes(
    "SELECT left_id, right_id, is_candidate, p FROM judged"
)

PREDICATE_STATS = with_ctes("""
SELECT predicate_id, coalesce(n_records, 0) AS n_records, coalesce(n_blocks, 0) AS n_blocks,
       coalesce(largest_block, 0) AS largest_block, coalesce(comparisons, 0) AS comparisons,
       coalesce(matches, 0) AS matches_covered, coalesce(distincts, 0) AS distincts_covered,
       matches_covered / (SELECT nullif(count(*), 0) FROM training WHERE answer = 'match') AS recall
FROM rule_predicates
LEFT JOIN (
    SELECT field, kind, count(*) AS n_blocks, max(n) AS largest_block,
           sum(n * (n - 1) // 2)::BIGINT AS comparisons
    FROM (SELECT field, kind, piece, count(*) AS n FROM pieces GROUP BY ALL) GROUP BY ALL
) USING (field, kind)
LEFT JOIN (SELECT field, kind, count(DISTINCT rec_no) AS n_records FROM pieces GROUP BY ALL)
    USING (field, kind)
LEFT JOIN (
    SELECT a.field, a.kind, count(DISTINCT label_id) FILTER (answer = 'match') AS matches,
           count(DISTINCT label_id) FILTER (answer = 'distinct') AS distincts
    FROM training JOIN pieces a ON a.rec_no = left_id
    SEMI JOIN pieces b
        ON b.rec_no = right_id AND b.field = a.field AND b.kind = a.kind AND b.piece = a.piece
    GROUP BY ALL) USING (field, kind)
""")

_RULE_KEY_PARTS = """(
    SELECT a.predicate_id AS first_id, b.predicate_id AS second_id, rec_no,
           a.piece AS first_piece, b.piece AS second_piece
    FROM (pieces NATURAL JOIN rule_predicates) a
    JOIN (pieces NATURAL JOIN rule_predicates) b USING (rec_no)
    WHERE if(first_id = second_id, a.piece = b.piece, first_id < second_id AND a.field <> b.field)
)"""

# Exact comparison counts per rule, which the sketch estimates for the blocking rule search.
# A single-predicate rule has first_id = second_id.
RULE_COSTS = with_ctes(f"""
SELECT first_id, second_id, sum(n * (n - 1) // 2)::BIGINT AS comparisons
FROM (SELECT * EXCLUDE (rec_no), count(*) AS n FROM {_RULE_KEY_PARTS} GROUP BY ALL) GROUP BY ALL
""")

RULE_COVERAGE = with_ctes(f"""
SELECT DISTINCT first_id, second_id, left_id, right_id FROM (
    SELECT * EXCLUDE (rec_no) FROM training JOIN {_RULE_KEY_PARTS} ON rec_no = left_id
    INTERSECT
    SELECT * EXCLUDE (rec_no) FROM training JOIN {_RULE_KEY_PARTS} ON rec_no = right_id)
WHERE answer = 'match'
""")
