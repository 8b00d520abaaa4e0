"""DuckDB SQL reference implementations of the pupil queries."""

from rollmatch.queries.common_sql import with_ctes

_school_code_sql = "if(rtrim({0}, ' ') <> '', {0}, '')".format

_NUMBER_USAGE = """(
    SELECT anchor_id, matricula, count(*) AS n_records, min(rec_no) AS first_id
    FROM clusters JOIN compared_values USING (rec_no)
    WHERE rtrim(matricula, ' ') <> '' GROUP BY ALL)"""

_MOST_FREQUENT_VALUE = """(
    SELECT anchor_id, {0} FROM clusters JOIN compared_values USING (rec_no)
    WHERE {0} IS NOT NULL GROUP BY anchor_id, {0}
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY count(*) DESC, max(rec_no) DESC) = 1
) USING (anchor_id)""".format

DUPLICATES_BY_SCHOOL = with_ctes(f"""
SELECT {_school_code_sql("e.inep")} AS inep, count(*) AS n_records, count(DISTINCT c.anchor_id) AS n_pupils,
       count(score) AS n_reported,
       count(score) FILTER ({_school_code_sql("e.inep")} <> {_school_code_sql("a.inep")}) AS n_elsewhere,
       n_reported / n_records AS reported_share
FROM clusters c JOIN enrolments e USING (rec_no) LEFT JOIN reported USING (rec_no)
JOIN enrolments a ON a.rec_no = c.anchor_id
GROUP BY 1
""")

CROSS_SCHOOL_DUPLICATES = with_ctes("""
SELECT * FROM (
    WITH stays AS (
        SELECT anchor_id, ano, inep, lower(matricula) AS matricula
        FROM clusters JOIN enrolments USING (rec_no) WHERE rtrim(inep, ' ') <> '')
    SELECT ano, a.inep AS inep_a, b.inep AS inep_b, count(DISTINCT anchor_id) AS n_pupils,
           count(DISTINCT anchor_id) FILTER (a.matricula IS DISTINCT FROM b.matricula)
               AS n_two_numbers
    FROM stays a JOIN stays b USING (anchor_id, ano) WHERE a.inep < b.inep GROUP BY ALL)
""")

NUMBER_CROSSWALK = with_ctes(f"""
SELECT anchor_id, matricula,
       arg_min(matricula, first_id) OVER (PARTITION BY anchor_id) AS kept_matricula, n_records,
       count(*) OVER (PARTITION BY matricula) > 1 AS is_shared
FROM {_NUMBER_USAGE} QUALIFY matricula <> kept_matricula
""")

SHARED_NUMBERS = with_ctes(f"""
SELECT matricula, sum(n_records)::BIGINT AS n_records, count(*) AS n_pupils,
       list(anchor_id ORDER BY anchor_id) AS anchor_ids
FROM {_NUMBER_USAGE} GROUP BY matricula HAVING n_pupils > 1
""")

MERGED_PUPILS = with_ctes(f"""
SELECT anchor_id, cluster_size AS n_records, nome, born AS birth_date, sexo, m_name, p_name
FROM clusters
LEFT JOIN {_MOST_FREQUENT_VALUE("nome")} LEFT JOIN {_MOST_FREQUENT_VALUE("born")} LEFT JOIN {_MOST_FREQUENT_VALUE("sexo")}
LEFT JOIN {_MOST_FREQUENT_VALUE("m_name")} LEFT JOIN {_MOST_FREQUENT_VALUE("p_name")}
WHERE rec_no = anchor_id
""")

ENROLMENT_HISTORY = with_ctes("""
SELECT rec_no, anchor_id, ano, (row_number() OVER w)::INTEGER AS step_no,
       lag(rec_no) OVER w AS previous_id,
       if(step_no > 1, lower(matricula) IS DISTINCT FROM lag(lower(matricula)) OVER w, NULL)
           AS number_changed,
       if(step_no > 1, inep IS DISTINCT FROM lag(inep) OVER w, NULL) AS school_changed
FROM clusters JOIN enrolments USING (rec_no) WHERE cluster_size > 1
WINDOW w AS (PARTITION BY anchor_id ORDER BY ano NULLS LAST, rec_no)
""")

DOUBTFUL_CLUSTERS = with_ctes("""
SELECT anchor_id, cluster_size, least_p, n_birth_dates, coalesce(refused, 0) AS n_refused
FROM (SELECT anchor_id, cluster_size,
             if(2 * count(*) = cluster_size * (cluster_size - 1), min(p), 0) AS least_p
      FROM inner_pairs GROUP BY anchor_id, cluster_size)
JOIN (SELECT anchor_id, count(DISTINCT born) AS n_birth_dates
      FROM clusters JOIN compared_values USING (rec_no) GROUP BY ALL) USING (anchor_id)
LEFT JOIN (
    SELECT a.anchor_id, count(*) AS refused
    FROM training JOIN clusters a ON a.rec_no = left_id JOIN clusters b ON b.rec_no = right_id
    WHERE answer = 'distinct' AND a.anchor_id = b.anchor_id GROUP BY ALL) USING (anchor_id)
WHERE least_p <= 0.5 OR n_birth_dates > 1 OR refused > 0
""")
