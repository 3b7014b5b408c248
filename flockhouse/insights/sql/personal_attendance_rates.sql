-- The ascending attendance rates of all people, per congregation and year, whose quartiles are estimated.
SELECT congregation_label, year, list(rate ORDER BY rate) AS rates
FROM (SELECT congregation_label, year, member_key, 100 * sum(attended) / count(*) AS rate
      FROM dated_attendance
      WHERE congregation_label IS NOT NULL
      GROUP BY ALL)
GROUP BY ALL
