-- The attendance fact, and the second feed's latest line for each pair that the fact lacks.
WITH offered AS (
    SELECT *, 'primary' AS source
    FROM fact_cg_attendance
    UNION ALL BY NAME
    SELECT person_id AS member_key, cg_key, date_key, event_key, (status = '1')::INT AS attended, role AS user_role,
           'supplementary' AS source, pj_datetime, pj_no, record_index
    FROM shred_api_json
    JOIN fact_cg_submission ON event_key = event_id
    WHERE record_type = 'FeedAttendance' AND person_id IS NOT NULL AND role IS NOT NULL AND status IN ('0', '1')
)
SELECT * EXCLUDE (pj_datetime, pj_no, record_index)
FROM offered
QUALIFY row_number() OVER (
    PARTITION BY member_key, event_key ORDER BY source, pj_datetime DESC, pj_no DESC, record_index DESC
) = 1
