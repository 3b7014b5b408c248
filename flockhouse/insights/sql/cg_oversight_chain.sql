-- Walks down from the groups without a parent. A group that is never reached lies on or below a cycle.
WITH RECURSIVE parents AS (
    SELECT cg_key,
           (SELECT joining.cg_key FROM cell_joinings joining
            WHERE member_key = led.leader_member_key AND joining.leader_member_key IS DISTINCT FROM member_key
            ORDER BY member_joined_date DESC, member_id DESC LIMIT 1) AS parent_cg_key
    FROM dim_cell_group led
), reached(cg_key, root_cg_key, depth) AS (
    SELECT cg_key, cg_key, 0 FROM parents WHERE parent_cg_key IS NULL
    UNION ALL
    SELECT parents.cg_key, root_cg_key, depth + 1 FROM parents JOIN reached ON reached.cg_key = parent_cg_key
)
SELECT *, root_cg_key IS NULL AS reaches_cycle
FROM parents
LEFT JOIN reached USING (cg_key)
