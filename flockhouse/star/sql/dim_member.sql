-- One row per person, with ages on 2026-03-15.
WITH people AS (
    SELECT *, CASE WHEN regexp_matches(user_birthdate, '^\d{4}-\d\d-\d\d') AND user_birthdate >= '0001'
                   THEN try_cast(left(user_birthdate, 10) AS DATE) END AS born,
           2026 - year(born) - (strftime(born, '%m-%d') > '03-15')::INT AS years
    FROM raw_users
), last_joined AS (
    SELECT member_key AS user_id, congregation_key
    FROM cell_joinings
    QUALIFY row_number() OVER (PARTITION BY member_key ORDER BY member_joined_date DESC, member_id DESC) = 1
)
SELECT member_key: user_id, full_name: user_first_name || ' ' || user_last_name,
       first_name: user_first_name, last_name: user_last_name, gender: user_gender,
       age_group: (SELECT arg_min(label, below)
                   FROM (VALUES (13, '12 and below'), (18, '13 - 17'), (24, '18 - 23'), (36, '24 - 35'),
                                (51, '36 - 50'), (9999, '66 and above')) bands(below, label)
                   WHERE years < below),
       membership: user_membership, user_role, is_baptized: coalesce(user_baptized, '') NOT IN ('', ' '),
       congregation_key, user_status, created_at: user_created_at
FROM people
LEFT JOIN last_joined USING (user_id)
