-- Meetings against weeks times running groups, per congregation and year.
SELECT congregation_label, year, total_events: count(*), week_count: count(DISTINCT week_of_year), cg_count,
       scheduled_pct: round(100 * total_events / (week_count * cg_count), 1)
FROM dated_meetings
JOIN cg_size_by_year USING (congregation_label, year)
WHERE status <> 'Archived'
GROUP BY congregation_label, year, cg_count
