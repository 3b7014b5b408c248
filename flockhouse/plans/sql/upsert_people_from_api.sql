-- Every person after the sync's records are applied, and what happened to them.
WITH sent AS (
    SELECT record_id AS user_id, [first_name, last_name, membership, status] AS sent_values
    FROM shred_api_json
    WHERE record_type = 'Person' AND record_id IS NOT NULL AND first_name || last_name || status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY pj_datetime DESC, pj_no DESC, record_index DESC) = 1
), known AS (
    SELECT user_id, [user_first_name, user_last_name, user_membership, user_status] AS known_values
    FROM raw_users
), merged AS (
    SELECT *, coalesce(sent_values, known_values) AS kept
    FROM known
    FULL JOIN sent USING (user_id)
)
SELECT user_id, user_first_name: kept[1], user_last_name: kept[2], user_membership: kept[3], user_status: kept[4],
       CASE WHEN known_values IS NULL THEN 'inserted'
            WHEN kept IS DISTINCT FROM known_values THEN 'updated'
            ELSE 'unchanged' END AS action
FROM merged
