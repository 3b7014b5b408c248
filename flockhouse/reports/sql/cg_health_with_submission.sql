-- Monthly attendance beside monthly submissions.
WITH submissions AS (
    SELECT congregation_label, year, month, sum(submitted)::BIGINT AS handed_in, count(*) AS held
    FROM dated_meetings
    WHERE congregation_label IS NOT NULL AND cancelled = 0
    GROUP BY ALL
)
SELECT congregation_label, year, month,
       total_attended: coalesce(total_attended, 0), total_records: coalesce(total_records, 0), attendance_rate_pct,
       visitor_count: coalesce(visitor_count, 0), leader_visits: coalesce(leader_visits, 0),
       submitted_count: coalesce(handed_in, 0), total_events: coalesce(held, 0),
       submission_rate_pct: round(100 * handed_in / held, 1)
FROM cg_health
FULL JOIN submissions USING (congregation_label, year, month)
