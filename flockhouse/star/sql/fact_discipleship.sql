-- One row per enrolment.
SELECT discipleship_key: dc_id, member_key: dc_user_key, started_date_key: strftime(dc_started_at, '%Y%m%d')::INT,
       completed_date_key: strftime(dc_completed_at, '%Y%m%d')::INT, status: dc_workflow_completion
FROM raw_discipleship_completion
