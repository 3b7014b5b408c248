-- People present on each mission trip or initiative, per congregation.
SELECT mission_name: grp_name, congregation_label, participant_count: count(DISTINCT attendee)
FROM course_lines
WHERE att_status = '1' AND (grp_type_key = 221572 OR contains(lower(grp_name), 'mission'))
GROUP BY ALL
