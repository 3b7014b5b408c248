-- People present at each leadership-track course.
SELECT training_name: grp_name, track: grp_tag_ministry, completed_count: count(DISTINCT attendee)
FROM course_lines
WHERE grp_type_key = 147987 AND regexp_matches(grp_tag_ministry, 'Level|EQ', 'i')
GROUP BY ALL
