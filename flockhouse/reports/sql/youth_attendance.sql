-- Check-ins and attendees per youth service and month.
SELECT service_name, year, month, total_checkins: count(*), unique_attendees: count(DISTINCT member_key)
FROM dated_checkins
WHERE congregation_code = 'NXG'
GROUP BY ALL
