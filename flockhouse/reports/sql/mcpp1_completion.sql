-- The reach of the first mission course.
SELECT congregation_label, mcpp1_completed: people, cg_member_count, mcpp1_completion_pct: share
FROM mission_course_reach
WHERE course = 'MCPP1'
