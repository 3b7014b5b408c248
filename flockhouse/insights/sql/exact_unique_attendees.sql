-- The exact figures that the monthly sketches estimate.
SELECT period, activities: count(*), people: count(DISTINCT member_key)
FROM (SELECT member_key, unnest([strftime(full_date, '%Y-%m'), strftime(full_date, '%Y'), 'all']) AS period
      FROM activities)
GROUP BY period
