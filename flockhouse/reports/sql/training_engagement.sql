-- People present at a class from 2025-03-15 on, against all cell-group members.
SELECT *, training_engagement_pct: round(100 * training_attendees / nullif(cg_member_count, 0), 1)
FROM (SELECT congregation_label, training_attendees: count(DISTINCT attendee),
             cg_member_count: (SELECT count(DISTINCT member_key) FROM cell_joinings)
      FROM course_lines
      WHERE grp_type_key = 147987 AND regexp_matches(event_startdatetime, '^\d{4}-\d\d-\d\d')
        AND try_cast(left(event_startdatetime, 10) AS DATE) >= DATE '2025-03-15'
      GROUP BY congregation_label)
