-- Active people per congregation.
SELECT congregation_label, member_count: count(*)
FROM labelled_members
WHERE user_status = 'active'
GROUP BY ALL
