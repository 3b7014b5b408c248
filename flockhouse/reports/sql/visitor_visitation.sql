-- Visits by people who are not yet members, per group.
SELECT cg_key, cg_name, zone, visitor_records: count(*), visitors_present: count_if(attended = 1)::BIGINT
FROM fact_cg_attendance line
JOIN dim_member USING (member_key)
JOIN dim_cell_group USING (cg_key)
WHERE membership = 'Visitor' AND line.user_role = 'visitor'
GROUP BY ALL
