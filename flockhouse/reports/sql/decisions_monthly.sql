-- Decision forms per month.
SELECT year, month, month_name, total_decisions: count(*)
FROM dated_decisions
GROUP BY ALL
