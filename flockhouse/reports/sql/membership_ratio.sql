-- Active people by membership class.
SELECT congregation_label,
       church_members: count_if(membership = 'Church Member')::BIGINT,
       cell_members: count_if(membership = 'Cell Member')::BIGINT,
       visitors: count_if(membership = 'Visitor')::BIGINT,
       total_people: church_members + cell_members + visitors,
       church_member_pct: round(100 * church_members / total_people, 1),
       cell_member_pct: round(100 * cell_members / total_people, 1)
FROM labelled_members
WHERE user_status = 'active'
GROUP BY congregation_label
HAVING total_people > 0
