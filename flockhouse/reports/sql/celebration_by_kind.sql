-- Check-ins by kind, per congregation and week.
SELECT congregation_label, year, week_of_year,
       regular_count: count_if(kind = 'Regular')::BIGINT, guest_count: count_if(kind = 'Guest')::BIGINT,
       volunteer_count: count_if(kind = 'Volunteer')::BIGINT, total_checkins: count(*)
FROM dated_checkins
WHERE congregation_label IS NOT NULL
GROUP BY ALL
