-- Zone leaders' presences as visitor, per group and week.
SELECT full_name, cg_name, zone, year, week_of_year, times_visited: sum(attended)::BIGINT
FROM dim_member person
JOIN dated_attendance line USING (member_key)
WHERE contains(person.user_role, 'Zone Leader') AND line.user_role = 'visitor'
GROUP BY ALL
