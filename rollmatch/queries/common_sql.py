"""DuckDB SQL expressions and CTEs shared by the other ``*_sql`` modules.

These are deliberately naive reference implementations without the library's optimizations, so
tests can validate its results against them. Each table in the data directory must be registered
as a view with the same name.
"""

import re
from string import ascii_uppercase

from rollmatch.enrolment import ENROLMENT_SCHEMA
from rollmatch.functions.text import ACCENTED_CHARS, UNACCENTED_CHARS

RAW_COLUMNS = ", ".join(ENROLMENT_SCHEMA.columns)


def lowercase_sql(expr: str) -> str:
    """Return SQL that lowercases text, yielding null if it is blank."""
    return f"CASE WHEN rtrim({expr}, ' ') <> '' THEN lower({expr}) END"


def fold_text_sql(expr: str) -> str:
    """Return SQL that lowercases, right-trims and strips accents, yielding null for blank text."""
    return f"nullif(translate(rtrim(lower({expr}), ' '), '{ACCENTED_CHARS}', '{UNACCENTED_CHARS}'), '')"


def words(expr: str) -> str:
    """Return SQL that splits text into a list of words."""
    return f"regexp_extract_all({expr}, '[^ ]+')"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a day-first date, yielding null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} *') "
        f"AND NOT contains({expr}, '/0000') "
        f"THEN try_strptime(trim({expr}), '%d/%m/%Y')::DATE END"
    )


def parse_integer_sql(expr: str, sql_type: str) -> str:
    """Return SQL that parses an integer, yielding null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *-?[0-9]+ *') "
        f"THEN try_cast(trim({expr}) AS {sql_type}) END"
    )


def edits(left: str, right: str) -> str:
    """Return SQL for the Levenshtein distance between two lowercase strings.

    DuckDB counts bytes, so non-ASCII characters are first mapped to unused uppercase letters.
    """
    non_ascii_chars = (
        f"array_to_string(list_sort(list_distinct("
        f"regexp_extract_all({left} || {right}, '[^[:ascii:]]'))), '')"
    )
    operands = (
        f"translate({expr}, {non_ascii_chars}, '{ascii_uppercase}')"
        for expr in (left, right)
    )
    return f"levenshtein({', '.join(operands)})"


def text_distance_sql(left: str, right: str) -> str:
    """Return SQL for edit distance divided by the longer length; null if either input is null."""
    return f"{edits(left, right)} / greatest(length({left}), length({right}))"


def date_distance_sql(left: str, right: str) -> str:
    """Return SQL for days apart divided by 365, capped at 1; null if either input is null."""
    return f"if(abs({left} - {right}) > 365, 365, abs({left} - {right})) / 365"


def with_scores(pairs_table: str) -> str:
    """Return SQL that adds the saved model's features, log-odds and probability to each pair."""
    features = {
        "d_nome": f"coalesce({text_distance_sql('a.nome', 'b.nome')}, 1)",
        "d_birth_date": f"coalesce({date_distance_sql('a.born', 'b.born')}, 0)",
        "d_sexo": f"coalesce({text_distance_sql('a.sexo', 'b.sexo')}, 1)",
        "d_m_name": f"coalesce({text_distance_sql('a.m_name', 'b.m_name')}, 0)",
        "miss_birth_date": "(a.born IS NULL OR b.born IS NULL)::DOUBLE",
        "miss_m_name": "(a.m_name IS NULL OR b.m_name IS NULL)::DOUBLE",
    }
    weight_sql = "(SELECT weight FROM model_weights WHERE feature = '{}')".format
    log_odds = " + ".join(
        [weight_sql("bias"), *(f"{name} * {weight_sql(name)}" for name in features)]
    )
    return f"""
        SELECT *, {log_odds} AS z, round(1 / (1 + exp(-({log_odds}))), 6) AS p
        FROM (SELECT t.*, {", ".join(f"{sql} AS {name}" for name, sql in features.items())}
              FROM {pairs_table} t
              JOIN compared_values a ON a.rec_no = t.left_id
              JOIN compared_values b ON b.rec_no = t.right_id)"""


def _export_field_sql(position: int, name: str) -> str:
    raw_expr = f"cells[{position}]"
    typed_expr = (
        parse_integer_sql(raw_expr, ENROLMENT_SCHEMA.integers[name])
        if name in ENROLMENT_SCHEMA.integers
        else raw_expr
    )
    return f"{typed_expr} AS {name}"


def _component_ctes(prefix: str) -> dict[str, str]:
    return {
        f"{prefix}reach": f"""
            SELECT rec_no, rec_no AS reached FROM {prefix}neighbours
            UNION
            SELECT n.rec_no, r.reached
            FROM {prefix}neighbours n JOIN {prefix}reach r ON r.rec_no = n.other_id
            WHERE r.reached < n.rec_no""",
        f"{prefix}components": f"""
            SELECT rec_no, min(reached) AS component_id FROM {prefix}reach GROUP BY rec_no""",
    }


# CTEs are listed in dependency order. ``register`` is the input table for matching.
_CTES = {
    "data_lines": f"""
        SELECT *, string_split(line_text, ',') AS cells, len(cells)::INTEGER AS n_fields,
               if(n_fields = {len(ENROLMENT_SCHEMA.columns)}, {parse_integer_sql("cells[1]", "BIGINT")}, NULL)
                   AS line_key
        FROM export_lines WHERE line_no <> 1""",
    "export_records": f"""
        SELECT {", ".join(_export_field_sql(*item) for item in enumerate(ENROLMENT_SCHEMA.columns, 1))}, n_lines
        FROM (SELECT any_value(cells) AS cells, count(*) AS n_lines
              FROM data_lines WHERE line_key IS NOT NULL
              GROUP BY line_key HAVING count(DISTINCT line_text) = 1)""",
    "single_changes": "SELECT DISTINCT * FROM enrolment_changes",
    "latest_changes": """
        SELECT *, count(*) OVER (PARTITION BY rec_no) AS n_changes FROM single_changes
        QUALIFY row_number() OVER (PARTITION BY rec_no ORDER BY changed_at DESC, change_id DESC) = 1
        """,
    "changed_register": f"""
        SELECT {RAW_COLUMNS}, NULL::BIGINT AS last_change_id
        FROM enrolments ANTI JOIN latest_changes USING (rec_no)
        UNION ALL
        SELECT {RAW_COLUMNS}, change_id FROM latest_changes WHERE op <> 'delete'""",
    "register": "SELECT * FROM enrolments",
    "compared_values": f"""
        SELECT rec_no, {lowercase_sql("nome")} AS nome, {parse_date_sql("birth_date")} AS born,
               {lowercase_sql("sexo")} AS sexo, {lowercase_sql("m_name")} AS m_name,
               {lowercase_sql("p_name")} AS p_name, lower(matricula) AS matricula
        FROM register""",
    "pieces": f"""
        SELECT DISTINCT * FROM (
            SELECT rec_no, field, kind, unnest(CASE kind
                WHEN 'whole' THEN [v]
                WHEN 'first3' THEN [left(v, 3)]
                WHEN 'last13' THEN [right(v, 13)]
                WHEN 'first_word' THEN [w[1]]
                WHEN 'last_word' THEN [w[-1]]
                WHEN 'each_word' THEN w
                WHEN 'sorted_words' THEN [array_to_string(list_sort(w), ' ')]
                WHEN 'full_date' THEN [d]
                WHEN 'year_month' THEN [left(d, 7)]
                WHEN 'year_only' THEN [left(d, 4)] END) AS piece
            FROM (SELECT rec_no, field, {fold_text_sql("cell")} AS v, {words("v")} AS w,
                         ({parse_date_sql("cell")})::VARCHAR AS d
                  FROM register UNPIVOT (cell FOR field IN (nome, birth_date, sexo, m_name)))
            JOIN (SELECT field, kind FROM rule_predicates
                  UNION SELECT field_a, kind_a FROM model_rules
                  UNION SELECT field_b, kind_b FROM model_rules) USING (field))
        WHERE piece IS NOT NULL""",
    "block_keys": """
        SELECT DISTINCT rule_id || ':' || a.piece || '|' || b.piece AS block_key, a.rec_no, rule_id
        FROM model_rules
        JOIN pieces a ON a.field = field_a AND a.kind = kind_a
        JOIN pieces b ON b.field = field_b AND b.kind = kind_b AND b.rec_no = a.rec_no""",
    "blocks": """
        SELECT *, min(block_key) OVER (PARTITION BY members) AS kept_key,
               block_size * (block_size - 1) // 2 AS comparisons
        FROM (SELECT block_key, rule_id, list(rec_no ORDER BY rec_no) AS members,
                     count(*) AS block_size
              FROM block_keys GROUP BY ALL)""",
    "kept_members": """
        SELECT block_key, block_size, unnest(members) AS rec_no
        FROM blocks WHERE block_size > 1 AND block_key = kept_key""",
    "meetings": """
        SELECT a.rec_no AS left_id, b.rec_no AS right_id, block_key, a.rule_id
        FROM block_keys a JOIN block_keys b USING (block_key) WHERE a.rec_no < b.rec_no""",
    "candidates": """
        SELECT left_id, right_id, min(block_key) AS block_key FROM meetings GROUP BY ALL""",
    "scored": with_scores("candidates"),
    "neighbours": """
        SELECT unnest([left_id, right_id]) AS rec_no, unnest([right_id, left_id]) AS other_id
        FROM scored WHERE p > 0.5""",
    **_component_ctes(""),
    # Average-linkage clustering: each iteration merges the highest-scoring pair of clusters in
    # every component that still has a pair above the threshold.
    "merging": """
        SELECT rec_no, component_id, rec_no AS anchor_id, 1::BIGINT AS size FROM components
        UNION ALL
        SELECT m.rec_no, component_id, if(m.anchor_id = high, low, m.anchor_id),
               if(m.anchor_id IN (low, high), joint, m.size)
        FROM merging m JOIN (
            SELECT a.component_id, least(a.anchor_id, b.anchor_id) AS low,
                   greatest(a.anchor_id, b.anchor_id) AS high, a.size + b.size AS joint,
                   sum(round(p * 1e6)::BIGINT) / any_value(a.size * b.size) AS mean
            FROM scored
            JOIN merging a ON a.rec_no = left_id
            JOIN merging b ON b.rec_no = right_id
            WHERE a.anchor_id <> b.anchor_id AND a.component_id = b.component_id
            GROUP BY 1, 2, 3, 4 HAVING mean > 500000
            QUALIFY row_number() OVER (PARTITION BY a.component_id ORDER BY -mean, low, high) = 1
        ) USING (component_id)""",
    "clusters": """
        SELECT *, count(*) OVER (PARTITION BY anchor_id) AS cluster_size
        FROM (SELECT rec_no, coalesce(min(anchor_id), rec_no) AS anchor_id
              FROM register LEFT JOIN merging USING (rec_no) GROUP BY rec_no)""",
    "inner_pairs": """
        SELECT left_id, right_id, p, a.anchor_id, a.cluster_size
        FROM scored JOIN clusters a ON a.rec_no = left_id JOIN clusters b ON b.rec_no = right_id
        WHERE a.anchor_id = b.anchor_id""",
    "member_scores": """
        SELECT rec_no, anchor_id, cluster_size,
               sum(round(p * 1e6)::BIGINT) / ((cluster_size - 1) * 1e6) AS score
        FROM (SELECT *, unnest([left_id, right_id]) AS rec_no FROM inner_pairs)
        GROUP BY rec_no, anchor_id, cluster_size""",
    "reported": """
        SELECT anchor_id, rec_no, score, matricula,
               first_value(matricula) OVER (PARTITION BY anchor_id ORDER BY rec_no)
                   AS anchor_matricula
        FROM member_scores JOIN compared_values USING (rec_no)
        QUALIFY score > 0.7 AND matricula IS DISTINCT FROM anchor_matricula""",
    "single_labels": """
        SELECT DISTINCT * REPLACE (
            least(left_id, right_id) AS left_id, greatest(left_id, right_id) AS right_id)
        FROM pair_labels WHERE left_id <> right_id""",
    "standing": """
        SELECT * FROM single_labels
        QUALIFY row_number() OVER (
            PARTITION BY left_id, right_id ORDER BY round_no DESC, label_id DESC) = 1""",
    "training": """
        SELECT * FROM standing
        WHERE answer IN ('match', 'distinct')
          AND left_id IN (SELECT rec_no FROM enrolments)
          AND right_id IN (SELECT rec_no FROM enrolments)""",
    "judged": f"""
        SELECT *, answer = 'match' AS is_match, block_key IS NOT NULL AS is_candidate,
               is_candidate AND p > 0.5 AS is_link
        FROM ({with_scores("training")}) LEFT JOIN candidates USING (left_id, right_id)""",
    "label_neighbours": """
        SELECT unnest([left_id, right_id]) AS rec_no, unnest([right_id, left_id]) AS other_id
        FROM training WHERE answer = 'match'""",
    **_component_ctes("label_"),
}


def with_ctes(
    statement: str, register: str = "enrolments", more_keys: str = "", **overrides: str
) -> str:
    """Prepend the shared CTEs that ``statement`` depends on, using ``register`` as the input table.

    ``more_keys`` is an optional query unioned into ``block_keys``. ``overrides`` replaces CTE
    definitions by name.
    """
    ctes = _CTES | {"register": f"SELECT * FROM {register}"} | overrides
    if more_keys:
        ctes["block_keys"] += f" UNION ALL {more_keys}"
    required_ctes: list[str] = []
    for name, body in reversed(ctes.items()):
        if re.search(rf"\b{name}\b", " ".join([statement, *required_ctes])):
            required_ctes.append(f"{name} AS MATERIALIZED ({body})")
    return (
        f"WITH RECURSIVE {', '.join(reversed(required_ctes))} {statement}"
        if required_ctes
        else statement
    )
