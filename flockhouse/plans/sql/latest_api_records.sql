-- The latest record of each type and id.
SELECT *
FROM shred_api_json
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY record_type, record_id ORDER BY pj_datetime DESC, pj_no DESC, record_index DESC
) = 1
