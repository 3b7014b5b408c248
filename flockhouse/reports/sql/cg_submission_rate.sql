-- Submitted registers against meetings held, per congregation and week.
SELECT congregation_label, year, week_of_year, submitted_count: sum(submitted)::BIGINT, total_events: count(*),
       submission_rate_pct: round(100 * submitted_count / total_events, 1)
FROM dated_meetings
WHERE congregation_label IS NOT NULL AND cancelled = 0
GROUP BY congregation_label, year, week_of_year
