-- Active cell-group leaders and assistants.
SELECT gender, age_group, congregation_label, count(*) AS leader_count
FROM labelled_members
WHERE user_status = 'active' AND user_role IN ('Cell Group Leader', 'Assistant Cell Group Leader')
GROUP BY ALL
