-- Each known person's periods in one congregation.
WITH counted AS (
    SELECT member_key, congregation_key, member_joined_date AS valid_from
    FROM cell_joinings
    JOIN raw_users ON user_id = member_key
    QUALIFY member_id = max(member_id) OVER (PARTITION BY member_key, member_joined_date)
), starts AS (
    SELECT *
    FROM counted
    QUALIFY congregation_key IS DISTINCT FROM
            lag(congregation_key, 1, -1) OVER (PARTITION BY member_key ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY member_key ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
