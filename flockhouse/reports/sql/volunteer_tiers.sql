-- The tier of everyone with a shift in March 2026.
SELECT member_key, tier: if(count(*) < 4, 'Moderate (1-3/month) - consistent', 'High (4+/month) - burnout risk')
FROM fact_serving
WHERE date_key // 100 = 202603
GROUP BY member_key
