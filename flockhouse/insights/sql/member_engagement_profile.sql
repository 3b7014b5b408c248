-- Each person's activity and milestones up to 2026-03-15.
WITH seen AS (
    SELECT member_key, full_name, congregation_label, user_status, membership,
           count(*) FILTER (kind = 'meeting' AND full_date >= DATE '2025-03-15') AS cg_meetings,
           count(*) FILTER (kind = 'checkin' AND full_date >= DATE '2025-03-15') AS checkins,
           count(*) FILTER (kind = 'shift' AND full_date >= DATE '2025-03-15') AS shifts,
           count(*) FILTER (kind = 'meeting' AND full_date >= DATE '2025-09-15') AS recent_meetings,
           max(full_date) AS last_seen
    FROM labelled_members
    LEFT JOIN activities USING (member_key)
    GROUP BY ALL
)
SELECT member_key, full_name, congregation_label, cg_meetings, checkins, shifts, last_seen,
       first_decision: (SELECT min(nd_submitted_at) FROM raw_new_decisions
                        WHERE nd_user_key = member_key AND nd_submitted_at BETWEEN '2020-01-01' AND '2026-03-15'),
       discipleship_completed: EXISTS (FROM raw_discipleship_completion
                                       WHERE dc_user_key = member_key AND dc_workflow_completion = 'Completed'
                                         AND dc_completed_at BETWEEN '2020-01-01' AND '2026-03-15'),
       is_lost_sheep: coalesce(user_status = 'active' AND membership = 'Church Member' AND recent_meetings = 0, false)
FROM seen
