-- People present at each mission course, per congregation, against all cell-group members.
SELECT *, share: round(100 * people / nullif(cg_member_count, 0), 1)
FROM (SELECT course, congregation_label, people: count(DISTINCT attendee),
             cg_member_count: (SELECT count(DISTINCT member_key) FROM cell_joinings)
      FROM (SELECT *, unnest(['MCPP1', 'MCPP2']) AS course FROM course_lines)
      WHERE contains(upper(grp_name), course)
      GROUP BY course, congregation_label)
