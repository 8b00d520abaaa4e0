"""DuckDB reference SQL for the blocking queries that have an exact expected result."""

from rollmatch.queries.common_sql import lowercase_sql, with_ctes

BLOCKING_MAP = with_ctes("SELECT block_key, rec_no, rule_id FROM block_keys")

PLURAL_BLOCKS = with_ctes("""
SELECT block_key, members, block_size, kept_key, block_key = kept_key AS is_kept
FROM blocks WHERE block_size > 1
""")

BLOCK_RECORDS = with_ctes(f"""
SELECT block_key, list({{
    'rec_no': rec_no, 'nome': {lowercase_sql("nome")}, 'birth_date': {lowercase_sql("birth_date")},
    'sexo': lower(sexo), 'm_name': {lowercase_sql("m_name")},
    'smaller_keys': list_filter(own_keys, lambda own: own < block_key)
}} ORDER BY rec_no) AS members
FROM kept_members JOIN enrolments USING (rec_no)
JOIN (SELECT rec_no, list(block_key ORDER BY block_key) AS own_keys FROM kept_members GROUP BY ALL)
    USING (rec_no)
GROUP BY block_key
""")

CANDIDATE_PAIRS = with_ctes("SELECT left_id, right_id, block_key FROM candidates")

BLOCKING_FUNNEL = with_ctes("""
SELECT (SELECT count(*) * (count(*) - 1) // 2 FROM enrolments) AS all_pairs,
       count(*) AS n_blocks,
       count(*) FILTER (block_size > 1) AS n_plural,
       count(*) FILTER (block_size > 1 AND block_key = kept_key) AS n_kept,
       coalesce(sum(comparisons), 0)::BIGINT AS plural_comparisons,
       coalesce(sum(comparisons) FILTER (block_key = kept_key), 0)::BIGINT AS kept_comparisons,
       (SELECT count(*) FROM candidates) AS n_candidates,
       (SELECT avg(is_candidate::INTEGER) FROM judged WHERE is_match) AS recall
FROM blocks
""")

BLOCK_SIZE_PROFILE = with_ctes("""
SELECT rule_id, 1::BIGINT << (length(bin(block_size)) - 1) AS size_class, count(*) AS n_blocks,
       sum(block_size)::BIGINT AS n_members, sum(comparisons)::BIGINT AS comparisons,
       first(block_key ORDER BY block_size DESC, block_key) AS largest_key,
       max(block_size) AS largest_size
FROM blocks GROUP BY ALL
""")

RULE_CONTRIBUTION = with_ctes("""
SELECT rule_id, count(p) AS n_pairs, count(*) FILTER (n_rules = 1) AS n_pairs_only,
       count(*) FILTER (p > 0.5) AS n_links,
       count(*) FILTER (p > 0.5 AND n_rules = 1) AS n_links_only
FROM model_rules LEFT JOIN (
    SELECT rule_id, p, count(*) OVER (PARTITION BY left_id, right_id) AS n_rules
    FROM (SELECT DISTINCT left_id, right_id, rule_id FROM meetings)
    JOIN scored USING (left_id, right_id)) USING (rule_id)
GROUP BY rule_id
""")

BLOCK_CAP_IMPACT = with_ctes("""
SELECT size_limit, (SELECT count(*) FROM blocks WHERE block_size > size_limit) AS blocks_dropped,
       count(*) FILTER (smallest <= size_limit) AS pairs_kept,
       count(*) FILTER (smallest > size_limit) AS pairs_lost,
       count(*) FILTER (smallest > size_limit AND p > 0.5) AS links_lost
FROM (VALUES (5), (10), (100), (1000)) limits(size_limit)
LEFT JOIN (
    SELECT left_id, right_id, p, min(block_size) AS smallest
    FROM meetings JOIN blocks USING (block_key) JOIN scored USING (left_id, right_id)
    GROUP BY ALL) ON true
GROUP BY size_limit
""")

UNMATCHABLE_RECORDS = with_ctes("""
SELECT rec_no, inep, (SELECT count(*) FROM block_keys k WHERE k.rec_no = v.rec_no) AS n_keys,
       list_filter([if(born IS NULL, 'birth_date', ''), if(v.m_name IS NULL, 'm_name', ''),
                    if(v.nome IS NULL, 'nome', ''), if(v.sexo IS NULL, 'sexo', '')],
                   lambda name: name <> '') AS missing_fields
FROM compared_values v JOIN enrolments USING (rec_no)
WHERE v.nome IS NULL OR v.sexo IS NULL OR rec_no NOT IN (SELECT rec_no FROM block_keys)
""")
