-- The shift fact, and the second feed's shifts that it lacks.
WITH feed AS (
    SELECT record_id AS source_id, person_id AS member_key, strftime(service_date, '%Y%m%d')::INT AS date_key,
           team_name, service_type AS ministry, position
    FROM latest_api_records
    WHERE record_type = 'FeedShift' AND person_id IS NOT NULL AND service_date IS NOT NULL AND team_name IS NOT NULL
    QUALIFY record_id = min(record_id) OVER (PARTITION BY person_id, service_date, lower(trim(team_name, ' ')))
)
SELECT 'primary' AS source, * RENAME (serving_key AS source_id)
FROM fact_serving
UNION ALL
SELECT 'supplementary', *
FROM feed
ANTI JOIN fact_serving known
    ON known.member_key = feed.member_key AND known.date_key = feed.date_key
    AND lower(trim(known.team_name, ' ')) = lower(trim(feed.team_name, ' '))
