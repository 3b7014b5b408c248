-- Every cell-group meeting. An unreadable date or flag is null.
SELECT cg_key,
       CASE WHEN regexp_matches(event_startdatetime, '^\d{4}-\d\d-\d\d') AND event_startdatetime >= '0001'
            THEN strftime(try_cast(left(event_startdatetime, 10) AS DATE), '%Y%m%d')::INT END AS date_key,
       event_id AS event_key,
       (event_att_committed_at IS NOT NULL)::INT AS submitted,
       CASE WHEN regexp_full_match(event_canceled, ' *[+-]?\d+ *') THEN try_cast(event_canceled AS INT) END AS cancelled
FROM raw_events
JOIN dim_cell_group ON cg_key = event_group_key
