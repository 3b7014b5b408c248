-- The check-ins within the calendar, with their day and congregation.
SELECT *
FROM fact_celebration_attendance
JOIN dim_date USING (date_key)
LEFT JOIN dim_congregation USING (congregation_key)
