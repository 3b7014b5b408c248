-- Enrolments by status.
SELECT status: dc_workflow_completion, total: count(*)
FROM raw_discipleship_completion
GROUP BY ALL
