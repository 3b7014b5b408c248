-- Active people on a team against all active people.
SELECT congregation_label, team_members: count(DISTINCT stm_user_key), total_members: count(DISTINCT member_key),
       serving_pct: round(100 * team_members / total_members, 1)
FROM labelled_members
LEFT JOIN raw_serving_teams_membership ON stm_user_key = member_key
WHERE congregation_label IS NOT NULL AND user_status = 'active'
GROUP BY congregation_label
