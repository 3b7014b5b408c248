-- Church-wide attendance per week.
SELECT year, week_of_year, week_start: min(full_date), total_attended: sum(attended)::BIGINT, total_records: count(*),
       attendance_rate_pct: round(100 * total_attended / total_records, 1)
FROM dated_attendance
GROUP BY year, week_of_year
