-- People with a shift from 2025-12-15 on, against active people.
SELECT congregation_label, active_servers: count(server), total_members: count_if(user_status = 'active')::BIGINT,
       actively_serving_pct: round(100 * active_servers / nullif(total_members, 0), 1)
FROM labelled_members
LEFT JOIN (SELECT DISTINCT member_key AS server FROM fact_serving WHERE date_key BETWEEN 20251215 AND 20301231)
    ON server = member_key
WHERE congregation_label IS NOT NULL
GROUP BY congregation_label
HAVING active_servers > 0
