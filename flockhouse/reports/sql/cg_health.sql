-- Attendance, visitors and leaders per congregation and month.
SELECT congregation_label, year, month, total_attended: sum(attended)::BIGINT, total_records: count(*),
       attendance_rate_pct: round(100 * total_attended / total_records, 1),
       visitor_count: count_if(user_role = 'visitor')::BIGINT, leader_visits: count_if(user_role = 'leader')::BIGINT
FROM dated_attendance
WHERE congregation_label IS NOT NULL
GROUP BY congregation_label, year, month
