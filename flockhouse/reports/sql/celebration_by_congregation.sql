-- Check-ins and attendees per congregation and month.
SELECT congregation_label, year, month, total_checkins: count(*), unique_attendees: count(DISTINCT member_key)
FROM dated_checkins
WHERE congregation_label IS NOT NULL
GROUP BY ALL
