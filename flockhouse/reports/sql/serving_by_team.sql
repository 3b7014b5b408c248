-- Shifts and volunteers per team and month.
SELECT ministry, team_name, year, month, total_serves: count(*), unique_volunteers: count(DISTINCT member_key)
FROM fact_serving
JOIN dim_date USING (date_key)
GROUP BY ALL
