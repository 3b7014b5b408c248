-- The share of register lines marked present, per group name, zone and week.
SELECT cg_name, zone, year, week_of_year, attended: sum(attended)::BIGINT, total_members: count(*),
       attendance_rate_pct: round(100 * sum(attended) / count(*), 1)
FROM dated_attendance
GROUP BY ALL
