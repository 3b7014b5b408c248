-- Decision forms per year, form and title.
SELECT year, form_id, form_title, total_decisions: count(*)
FROM dated_decisions
GROUP BY ALL
