-- This month's volunteers per tier.
SELECT frequency_tier: tier, member_count: count(*)
FROM volunteer_tiers
GROUP BY ALL
