-- Rejected source rows per fact and reason.
WITH rejects(table_name, reject_reason, event_key) AS (
    SELECT 'fact_cg_attendance', reject_reason, event_key
    FROM cell_register_lines
    WHERE reject_reason IS NOT NULL
    UNION ALL
    SELECT 'fact_cg_submission',
           if(date_key IS NULL, 'event_startdatetime is not a date', 'event_canceled is not an integer'), event_key
    FROM cell_meetings
    ANTI JOIN fact_cg_submission USING (event_key)
)
SELECT table_name, reject_reason, rejected_rows: count(*), meetings: count(DISTINCT event_key),
       example_event_id: max(event_key)
FROM rejects
GROUP BY ALL
