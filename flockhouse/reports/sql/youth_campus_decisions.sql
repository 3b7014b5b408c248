-- Forms that name the youth or campus programme, per congregation and month.
SELECT congregation_label, year, month, total_decisions: count(*)
FROM dated_decisions
WHERE list_has_any(regexp_extract_all(form_title, '\w+') || regexp_extract_all(reason, '\w+'), ['NXG', 'CC'])
GROUP BY ALL
