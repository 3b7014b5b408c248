-- The audit of an all-or-nothing refresh of a newly installed warehouse, and what is visible afterwards.
WITH pointers(table_name, person, first_day, second_day) AS (
    SELECT 'dim_cell_group', leader_member_key, NULL, NULL FROM dim_cell_group
    UNION ALL SELECT 'fact_cg_attendance', member_key, date_key, NULL FROM fact_cg_attendance
    UNION ALL SELECT 'fact_cg_submission', NULL, date_key, NULL FROM fact_cg_submission
    UNION ALL SELECT 'fact_decisions', member_key, date_key, NULL FROM fact_decisions
    UNION ALL SELECT 'fact_discipleship', member_key, started_date_key, completed_date_key FROM fact_discipleship
    UNION ALL SELECT 'fact_celebration_attendance', member_key, date_key, NULL FROM fact_celebration_attendance
    UNION ALL SELECT 'fact_serving', member_key, date_key, NULL FROM fact_serving
), broken AS (
    SELECT table_name, count(*) AS broken_rows
    FROM pointers
    WHERE (person IS NOT NULL AND person NOT IN (SELECT user_id FROM raw_users))
       OR least(first_day, second_day) < 20200101 OR greatest(first_day, second_day) > 20301231
    GROUP BY ALL
), audit AS (
    SELECT table_name, row_count AS staged_rows, rejected_rows, coalesce(broken_rows, 0) AS broken_references,
           sum(rejected_rows + coalesce(broken_rows, 0)) OVER () = 0 AS published
    FROM refresh_warehouse_full
    LEFT JOIN broken USING (table_name)
)
SELECT *, if(published OR table_name IN ('dim_date', 'dim_congregation'), staged_rows, 0) AS visible_rows
FROM audit
