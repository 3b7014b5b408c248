-- What each run of the sync stored. `elements` is null for a failed response.
WITH judged AS (
    SELECT *, CASE WHEN json_valid(pj_json) THEN pj_json::JSON END AS body,
           CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_array_length(body, '$.data') END AS elements
    FROM raw_api_json
)
SELECT pj_job_id, first_fetched: min(pj_datetime), last_fetched: max(pj_datetime), responses: count(*),
       failed_responses: count(*) - count(elements),
       repeated_responses: count(elements) - count(DISTINCT pj_json) FILTER (elements IS NOT NULL),
       records: coalesce(sum(elements), 0)::BIGINT,
       missing_pages: CASE WHEN pj_job_id IS NOT NULL THEN
           greatest(max(pj_part), 0) - count(DISTINCT pj_part) FILTER (elements IS NOT NULL AND pj_part >= 1) END
FROM judged
GROUP BY pj_job_id
