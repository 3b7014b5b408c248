-- The attendance rows within the calendar, with their day and group.
SELECT *
FROM fact_cg_attendance
JOIN dim_date USING (date_key)
JOIN labelled_groups USING (cg_key)
