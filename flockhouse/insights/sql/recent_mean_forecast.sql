-- The eight weeks from 2026-01-19, with the forecast to beat: the mean of the eight weeks before.
WITH weeks AS (
    SELECT congregation_label AS label, DATE '2026-01-19' + 7 * unnest(range(8))::INT AS week_start,
           count_if(full_date >= DATE '2025-11-24') / 8 AS recent_mean
    FROM dated_checkins
    WHERE congregation_label IS NOT NULL AND full_date < DATE '2026-01-19'
    GROUP BY congregation_label
)
SELECT congregation_label: label, week_start,
       actual_checkins: (SELECT count(*) FROM dated_checkins scan
                         WHERE scan.congregation_label = label AND full_date BETWEEN week_start AND week_start + 6),
       forecast_checkins: recent_mean
FROM weeks
