-- One row per person and cell-group meeting.
SELECT * EXCLUDE (job_date)
FROM winning_lines
