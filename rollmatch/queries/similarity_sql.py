"""DuckDB SQL reference implementations of the exact similarity queries."""

from rollmatch.queries.common_sql import edits, fold_text_sql, with_ctes, words

DISTINCT_NAMES = f"""
SELECT field, {fold_text_sql("cell")} AS field_value, count(*) AS n_records
FROM enrolments UNPIVOT (cell FOR field IN (nome, m_name))
WHERE field_value IS NOT NULL GROUP BY ALL
"""

WORD_INDEX = f"""
SELECT field, field_value, word, tf, df,
       product / sqrt(sum(product * product) OVER (PARTITION BY field, field_value)) AS weight
FROM (
    SELECT field, field_value, word, count(*)::INTEGER AS tf,
           count(*) OVER (PARTITION BY field, word) AS df, tf * ln(1 + n / df) AS product
    FROM (SELECT *, unnest({words("field_value")}) AS word
          FROM (SELECT *, count(*) OVER (PARTITION BY field) AS n FROM ({DISTINCT_NAMES})))
    GROUP BY field, field_value, word, n)
"""

SIMILARITY_BLOCKS = f"""
WITH terms AS MATERIALIZED (SELECT * FROM ({WORD_INDEX}) WHERE field = 'nome'),
close_names AS MATERIALIZED (
    SELECT a.field_value AS value_a, b.field_value AS value_b,
           round(sum(a.weight * b.weight), 6) AS cosine
    FROM terms a JOIN terms b USING (word) WHERE a.field_value <= b.field_value
    GROUP BY 1, 2 HAVING cosine >= 0.8)
SELECT value_a, value_b, rec_no, cosine
FROM (SELECT *, unnest(list_distinct([value_a, value_b])) AS borne FROM close_names)
JOIN enrolments ON {fold_text_sql("nome")} = borne
"""

NEAR_NAMES = with_ctes(f"""
SELECT left_id, right_id, inep, edits, block_key IS NOT NULL AS is_candidate FROM (
    WITH named AS MATERIALIZED (
        SELECT rec_no, inep, {fold_text_sql("nome")} AS name, lower(matricula) AS matricula
        FROM enrolments WHERE rtrim(inep, ' ') <> '')
    SELECT a.rec_no AS left_id, b.rec_no AS right_id, inep,
           if(strlen(a.name || b.name) = length(a.name || b.name),
              levenshtein(a.name, b.name), {edits("a.name", "b.name")})::INTEGER AS edits
    FROM named a JOIN named b USING (inep)
    WHERE a.rec_no < b.rec_no AND abs(length(a.name) - length(b.name)) <= 2
      AND a.matricula IS DISTINCT FROM b.matricula OFFSET 0)
LEFT JOIN candidates USING (left_id, right_id) WHERE edits <= 2
""")
