-- Active people in any pastoral office.
SELECT user_role, gender, age_group, congregation_label, count(*) AS pastor_count
FROM labelled_members
WHERE user_status = 'active' AND contains(user_role, 'Pastor')
GROUP BY ALL
