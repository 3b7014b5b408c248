-- Active pastors and elders.
SELECT user_role, gender, age_group, congregation_label, count(*) AS staff_count
FROM labelled_members
WHERE user_status = 'active'
  AND user_role IN ('Pastor', 'Zone Pastor', 'Elder', 'Zone Leader | Pastor', 'Zone Leader | Elder', 'Pastor | Elder')
GROUP BY ALL
