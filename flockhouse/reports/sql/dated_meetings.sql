-- The meetings within the calendar, with their day and group.
SELECT *
FROM fact_cg_submission
JOIN dim_date USING (date_key)
JOIN labelled_groups USING (cg_key)
