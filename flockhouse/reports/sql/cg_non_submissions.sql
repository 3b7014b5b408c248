-- Meetings held whose register is missing.
SELECT cg_name, zone, congregation_label, event_date: full_date
FROM dated_meetings
WHERE congregation_label IS NOT NULL AND cancelled = 0 AND submitted = 0
