-- Pastors' presences as leader, per group and week.
SELECT full_name, person.user_role, cg_name, zone, year, week_of_year, times_attended: sum(attended)::BIGINT
FROM dim_member person
JOIN dated_attendance line USING (member_key)
WHERE contains(person.user_role, 'Pastor') AND line.user_role = 'leader'
GROUP BY ALL
