-- Attendance per week with a register, for each zone and for all zones together.
SELECT zone, round(present / weeks, 1) AS avg_weekly_attendance,
       round(sum(present) OVER () / sum(weeks) OVER (), 1) AS all_zones_avg
FROM (SELECT zone, sum(attended) AS present, count(DISTINCT (year, week_of_year)) AS weeks
      FROM dated_attendance
      GROUP BY zone)
