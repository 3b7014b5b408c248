-- Rows, rejects and the sum of the date keys of each star table.
SELECT table_name, row_count, rejected_rows::BIGINT AS rejected_rows, coalesce(dates, 0)::BIGINT AS date_key_total
FROM (
    SELECT 'dim_date', count(*), 0, sum(date_key) FROM dim_date
    UNION ALL SELECT 'dim_congregation', count(*), 0, 0 FROM dim_congregation
    UNION ALL SELECT 'dim_member', count(*), 0, 0 FROM dim_member
    UNION ALL SELECT 'dim_cell_group', count(*), 0, 0 FROM dim_cell_group
    UNION ALL SELECT 'fact_cg_attendance', count(*), (SELECT count(reject_reason) FROM cell_register_lines),
                     sum(date_key) FROM fact_cg_attendance
    UNION ALL SELECT 'fact_cg_submission', count(*), (SELECT count(*) FROM cell_meetings) - count(*),
                     sum(date_key) FROM fact_cg_submission
    UNION ALL SELECT 'fact_decisions', count(*), 0, sum(date_key) FROM fact_decisions
    UNION ALL SELECT 'fact_discipleship', count(*), 0, sum(started_date_key) FROM fact_discipleship
    UNION ALL SELECT 'fact_celebration_attendance', count(*), 0, sum(date_key) FROM fact_celebration_attendance
    UNION ALL SELECT 'fact_serving', count(*), 0, sum(date_key) FROM fact_serving
) measured(table_name, row_count, rejected_rows, dates)
