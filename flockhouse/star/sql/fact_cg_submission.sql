-- One row per readable cell-group meeting.
SELECT *
FROM cell_meetings
WHERE date_key IS NOT NULL AND cancelled IS NOT NULL
