-- The reach of the second mission course.
SELECT congregation_label, mcpp2_completed: people, cg_member_count, mcpp2_completion_pct: share
FROM mission_course_reach
WHERE course = 'MCPP2'
