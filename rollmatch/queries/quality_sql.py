"""DuckDB SQL reference implementations of the model quality queries."""

from rollmatch.queries.common_sql import text_distance_sql, with_ctes

CONFUSION_COUNTS = """
    count(*) FILTER ({0} AND is_match) AS tp, count(*) FILTER ({0} AND NOT is_match) AS fp,
    count(*) FILTER (NOT {0} AND is_match) AS fn, count(*) FILTER (NOT {0} AND NOT is_match) AS tn
""".format

_RATES = (
    "tp / nullif(tp + fp, 0) AS pair_precision, tp / nullif(tp + fn, 0) AS pair_recall"
)

THRESHOLD_SWEEP = with_ctes(f"""
SELECT *, row_number() OVER (ORDER BY f1 DESC NULLS LAST, threshold_pct) = 1 AS is_best
FROM (SELECT pct::INTEGER AS threshold_pct, {CONFUSION_COUNTS("(is_candidate AND p > pct / 100)")},
             {_RATES}, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
      FROM range(5, 100, 5) steps(pct) LEFT JOIN judged ON true GROUP BY pct)
""")

MODEL_ERRORS = with_ctes("""
SELECT left_id, right_id,
       CASE WHEN is_link THEN 'false_link' WHEN is_candidate THEN 'low_score'
            ELSE 'not_blocked' END AS cause,
       p, a.nome AS left_nome, b.nome AS right_nome
FROM judged JOIN enrolments a ON a.rec_no = left_id JOIN enrolments b ON b.rec_no = right_id
WHERE is_match <> is_link
""")

STAGE_QUALITY = with_ctes(f"""
SELECT * EXCLUDE (tn), {_RATES} FROM (
    SELECT stage, {CONFUSION_COUNTS("accepted[place]")}
    FROM (VALUES (1, 'candidates'), (2, 'links'), (3, 'components'), (4, 'clusters'))
        stages(place, stage)
    LEFT JOIN (
        SELECT is_match, [is_candidate, is_link, coalesce(a.component_id = b.component_id, false),
                          c.anchor_id = d.anchor_id] AS accepted
        FROM judged
        LEFT JOIN components a ON a.rec_no = left_id LEFT JOIN components b ON b.rec_no = right_id
        JOIN clusters c ON c.rec_no = left_id JOIN clusters d ON d.rec_no = right_id) ON true
    GROUP BY stage)
""")

LINK_CHANGES = with_ctes(f"""
SELECT *, if(new_p > 0.5, 'gained', 'lost') AS effect FROM (
    SELECT left_id, right_id, p AS old_p, round(1 / (1 + exp(
               -(z + 0.5 - coalesce(4 * {text_distance_sql("a.p_name", "b.p_name")}, 0.5))
           )), 6) AS new_p
    FROM scored
    JOIN compared_values a ON a.rec_no = left_id JOIN compared_values b ON b.rec_no = right_id)
WHERE (old_p > 0.5) <> (new_p > 0.5)
""")
