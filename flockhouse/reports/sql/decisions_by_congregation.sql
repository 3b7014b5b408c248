-- Decision forms per congregation and month.
SELECT congregation_label, year, month, total_decisions: count(*)
FROM dated_decisions
WHERE congregation_label IS NOT NULL
GROUP BY ALL
