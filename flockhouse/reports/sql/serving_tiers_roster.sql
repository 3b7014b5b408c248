-- People on a team per tier.
SELECT frequency_tier: coalesce(tier, 'Low (0/month) - capacity available'), member_count: count(DISTINCT stm_user_key)
FROM raw_serving_teams_membership
LEFT JOIN volunteer_tiers ON member_key = stm_user_key
WHERE stm_user_key IS NOT NULL
GROUP BY ALL
