-- Every line of a cell group's register, with the reason if it is rejected.
SELECT att_user_key AS member_key, cg_key, date_key, event_key,
       CASE WHEN regexp_full_match(att_status, ' *[+-]?\d+ *') THEN try_cast(att_status AS INT) END AS attended,
       att_user_role AS user_role, att_job_date AS job_date,
       CASE WHEN member_key IS NULL THEN 'att_user_key is missing'
            WHEN attended IS NULL THEN 'att_status is not an integer'
            WHEN date_key IS NULL THEN 'event_startdatetime is not a date' END AS reject_reason
FROM raw_attendance
JOIN cell_meetings ON event_key = att_event_key
