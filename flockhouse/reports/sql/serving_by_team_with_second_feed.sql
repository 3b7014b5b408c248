-- Shifts and volunteers per team and month, from both feeds.
SELECT ministry, team_name, year, month, total_serves: count(*), unique_volunteers: count(DISTINCT member_key)
FROM merge_supplementary_shifts
JOIN dim_date USING (date_key)
GROUP BY ALL
