-- Enrolments by starting month and status.
SELECT year(dc_started_at)::INT AS year, month(dc_started_at)::INT AS month, status: dc_workflow_completion,
       participant_count: count(*)
FROM raw_discipleship_completion
WHERE year(dc_started_at) BETWEEN 2020 AND 2030
GROUP BY ALL
