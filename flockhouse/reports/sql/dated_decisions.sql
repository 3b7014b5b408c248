-- The decision forms within the calendar, with their day and congregation.
SELECT *
FROM fact_decisions
JOIN dim_date USING (date_key)
LEFT JOIN dim_congregation USING (congregation_key)
