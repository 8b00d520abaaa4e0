"""DuckDB reference SQL for the maintenance queries, computed by diffing two full recomputations."""

from rollmatch.queries.common_sql import with_ctes

_KEYS = "SELECT block_key, rec_no, true AS present FROM block_keys"
_ANCHORS = "SELECT rec_no, anchor_id FROM clusters"
_COMPONENTS = """
    SELECT rec_no, coalesce(component_id, rec_no) AS component_id
    FROM register LEFT JOIN components USING (rec_no)"""

MERGED_REGISTER = with_ctes("SELECT * FROM changed_register")

KEY_CHANGES = f"""
SELECT block_key, rec_no, if(a.present, 'removed', 'added') AS effect
FROM ({with_ctes(_KEYS)}) a
FULL JOIN ({with_ctes(_KEYS, "changed_register")}) b USING (block_key, rec_no)
WHERE a.present IS NULL OR b.present IS NULL
"""

COMPONENT_MOVES = f"""
SELECT rec_no, a.component_id AS old_component, b.component_id AS new_component
FROM ({with_ctes(_COMPONENTS)}) a
FULL JOIN ({with_ctes(_COMPONENTS, "changed_register")}) b USING (rec_no)
WHERE old_component IS DISTINCT FROM new_component
"""

CARRIED_IDS = f"""
WITH earlier(rec_no, old_id) AS MATERIALIZED ({with_ctes(_ANCHORS)}),
later AS MATERIALIZED (
    FROM ({with_ctes(_ANCHORS, "changed_register")}) LEFT JOIN earlier USING (rec_no)),
heirs AS (
    SELECT old_id, anchor_id FROM later WHERE old_id IS NOT NULL GROUP BY old_id, anchor_id
    QUALIFY row_number() OVER (PARTITION BY old_id ORDER BY count(*) DESC, anchor_id) = 1),
inherited AS (SELECT anchor_id, min(old_id) AS inherited_id FROM heirs GROUP BY anchor_id),
newcomers AS (
    SELECT anchor_id, row_number() OVER (ORDER BY anchor_id) AS turn
    FROM (SELECT anchor_id FROM later EXCEPT SELECT anchor_id FROM heirs)),
unused AS (
    SELECT free_id, row_number() OVER (ORDER BY free_id) AS turn
    FROM (SELECT row_number() OVER () AS free_id
          FROM (SELECT rec_no FROM earlier UNION ALL SELECT rec_no FROM later)
          EXCEPT SELECT old_id FROM earlier))
SELECT rec_no, anchor_id, old_id, inherited_id, coalesce(inherited_id, free_id) AS pupil_id
FROM later LEFT JOIN inherited USING (anchor_id)
LEFT JOIN (FROM newcomers JOIN unused USING (turn)) USING (anchor_id)
"""
