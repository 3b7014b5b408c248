-- Meetings held and cancelled per week.
SELECT year, week_of_year,
       active_sessions: count_if(cancelled = 0)::BIGINT, cancelled_sessions: count_if(cancelled = 1)::BIGINT
FROM dated_meetings
GROUP BY ALL
