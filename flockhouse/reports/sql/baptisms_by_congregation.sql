-- Active baptized people per congregation.
SELECT congregation_label, baptized_count: count(*)
FROM labelled_members
WHERE congregation_label IS NOT NULL AND user_status = 'active' AND is_baptized
GROUP BY ALL
