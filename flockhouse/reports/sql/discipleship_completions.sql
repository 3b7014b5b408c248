-- Completed courses by month of completion.
SELECT year(dc_completed_at)::INT AS year, month(dc_completed_at)::INT AS month, completed_count: count(*)
FROM raw_discipleship_completion
WHERE dc_workflow_completion = 'Completed' AND year(dc_completed_at) BETWEEN 2020 AND 2030
GROUP BY ALL
