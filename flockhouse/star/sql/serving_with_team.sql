-- Shifts under their team's latest name and ministry.
SELECT shift.* REPLACE (coalesce(team.team_name, shift.team_name) AS team_name,
                        coalesce(team.service_type, shift.ministry) AS ministry)
FROM fact_serving shift
JOIN raw_serving_attendance ON sa_id = serving_key
LEFT JOIN latest_api_records team ON record_type = 'Team' AND record_id = sa_team_key
