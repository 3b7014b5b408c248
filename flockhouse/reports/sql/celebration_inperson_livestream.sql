-- Check-ins, headcount and viewers per service and UTC day.
WITH scanned AS (
    SELECT ce_id: ca_ce_key, service_date: make_timestamp(epoch_us(ca_created_at))::DATE, scans: count(*)
    FROM raw_checkin_attendance
    GROUP BY ALL
), recorded AS (
    SELECT ce_id: service_id, day: make_timestamp(epoch_us(starts_at))::DATE,
           headcount: sum(if(record_type = 'EventTime', total_count, NULL))::BIGINT,
           livestream_viewers: sum(if(record_type = 'Livestream', viewers, NULL))::BIGINT
    FROM latest_api_records
    WHERE record_type IN ('EventTime', 'Livestream') AND starts_at IS NOT NULL
    GROUP BY ALL
)
SELECT ce_id, service_name: ce_name, service_date, checkins: coalesce(scans, 0), headcount, livestream_viewers
FROM scanned
FULL JOIN (SELECT * RENAME (day AS service_date) FROM recorded) USING (ce_id, service_date)
JOIN raw_checkin_events USING (ce_id)
