-- One row per record of a stored response. `strings` and `numbers` hold the attributes of that JSON kind.
WITH pages AS (
    SELECT pj_no, pj_datetime, CASE WHEN json_valid(pj_json) THEN pj_json::JSON END AS body
    FROM raw_api_json
), elements AS (
    SELECT pj_no, pj_datetime, unnest(body -> '$.data[*]') AS element,
           unnest(range(json_array_length(body, '$.data')::BIGINT))::INT AS record_index
    FROM pages
    WHERE json_type(body, '$.data') = 'ARRAY'
), sorted AS (
    SELECT *, element -> '$.attributes' AS attributes, list_distinct(json_keys(attributes)) AS names,
           map_from_entries([(name, attributes ->> name) FOR name IN names
                             IF json_type(attributes, name) = 'VARCHAR']) AS strings,
           map_from_entries([(name, try_cast(attributes ->> name AS BIGINT)) FOR name IN names
                             IF json_type(attributes, name) IN ('BIGINT', 'UBIGINT')]) AS numbers
    FROM elements
)
SELECT pj_no, record_index, pj_datetime,
       record_type: CASE WHEN json_type(element, '$.type') = 'VARCHAR' THEN element ->> '$.type' END,
       record_id: CASE WHEN regexp_full_match(json_extract(element, '$.id'), '"\d+"')
                       THEN try_cast(element ->> '$.id' AS BIGINT) END,
       first_name: strings['first_name'], last_name: strings['last_name'], membership: strings['membership'],
       status: strings['status'], team_name: strings['team_name'], service_type: strings['service_type'],
       service_id: numbers['service_id'],
       starts_at: CASE WHEN regexp_full_match(strings['starts_at'], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ')
                       THEN try_cast(strings['starts_at'] AS TIMESTAMPTZ) END,
       total_count: numbers['total_count'], guest_count: numbers['guest_count'], viewers: numbers['viewers'],
       person_id: numbers['person_id'], "position": strings['position'],
       service_date: CASE WHEN regexp_full_match(strings['service_date'], '\d{4}-\d\d-\d\d')
                          THEN try_cast(strings['service_date'] AS DATE) END,
       event_id: numbers['event_id'], role: strings['role']
FROM sorted
