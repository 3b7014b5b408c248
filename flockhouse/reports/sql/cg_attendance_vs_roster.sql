-- Different people present against the recorded size, per group and week.
SELECT cg_key, cg_name, year, week_of_year, people_present: count(DISTINCT if(attended = 1, member_key, NULL)), cg_size,
       attendance_pct: round(100 * people_present / nullif(cg_size, 0), 1)
FROM dated_attendance
GROUP BY cg_key, cg_name, cg_size, year, week_of_year
