-- Check-ins by kind, per service and week.
SELECT ce_id: ca_ce_key, service_name, year, week_of_year,
       regular_count: count_if(kind = 'Regular')::BIGINT, guest_count: count_if(kind = 'Guest')::BIGINT,
       volunteer_count: count_if(kind = 'Volunteer')::BIGINT, total_checkins: count(*)
FROM dated_checkins
JOIN raw_checkin_attendance ON ca_id = checkin_key
GROUP BY ALL
