-- Presences per zone and week.
SELECT zone, year, week_of_year, total_attended: count(*), total_records: count(*)
FROM dated_attendance
WHERE attended = 1
GROUP BY ALL
