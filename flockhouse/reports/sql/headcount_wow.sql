-- Weekly headcounts beside those of the week before.
WITH weekly AS (
    SELECT year(starts_at)::INT AS year, week(starts_at)::INT AS week_of_year, sum(total_count)::BIGINT AS headcount
    FROM latest_api_records
    JOIN raw_checkin_events ON ce_id = service_id
    WHERE record_type = 'EventTime' AND total_count IS NOT NULL AND year(starts_at) BETWEEN 2020 AND 2030
    GROUP BY ALL
), neighbours AS (
    SELECT later.*, arg_max(earlier.headcount, earlier.week_of_year) AS previous_headcount
    FROM weekly later
    LEFT JOIN weekly earlier
        ON earlier.year = later.year - (later.week_of_year = 1)::INT
        AND later.week_of_year IN (1, earlier.week_of_year + 1)
    GROUP BY ALL
)
SELECT *, wow_change_pct: round(100 * (headcount - previous_headcount) / nullif(previous_headcount, 0), 1)
FROM neighbours
