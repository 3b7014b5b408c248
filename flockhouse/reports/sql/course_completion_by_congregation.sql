-- Active people who attended each mission course, against all active people of their congregation.
WITH candidates AS (
    SELECT member_key, congregation_label, unnest(['MCPP1', 'MCPP2']) AS course
    FROM labelled_members
    WHERE congregation_label IS NOT NULL AND user_status = 'active'
), outcomes AS (
    SELECT *, EXISTS (FROM course_lines WHERE attendee = member_key AND contains(upper(grp_name), course)) AS came
    FROM candidates
)
SELECT course, congregation_label, completed: count_if(came)::BIGINT, total_members: count(*),
       completion_pct: round(100 * completed / total_members, 1)
FROM outcomes
GROUP BY course, congregation_label
