-- Each person's record in a group, spelled as one letter per meeting, and the runs in it.
WITH spelled AS (
    SELECT member_key, cg_key, string_agg(if(attended = 1, 'P', 'A'), '' ORDER BY date_key, event_key) AS marks,
           max(date_key) FILTER (attended = 1) AS last_key
    FROM fact_cg_attendance
    WHERE date_key BETWEEN 20200101 AND 20260315
      AND event_key IN (SELECT event_key FROM fact_cg_submission WHERE cancelled = 0)
    GROUP BY ALL
)
SELECT member_key, cg_key, meetings: length(marks), presences: length(replace(marks, 'A', '')),
       longest_presence_run: length(list_max(string_split(marks, 'A'))),
       longest_absence_run: length(list_max(string_split(marks, 'P'))),
       current_absence_run: length(string_split(marks, 'P')[-1]),
       last_present: strptime(last_key::VARCHAR, '%Y%m%d')::DATE
FROM spelled
