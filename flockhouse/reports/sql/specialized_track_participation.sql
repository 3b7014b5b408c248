-- People enrolled in each specialized programme.
SELECT program_name: grp_name, participant_count: count(DISTINCT member_user_key)
FROM raw_groups
JOIN raw_group_membership ON member_grp_key = grp_id
WHERE grp_type_key = 147987 AND regexp_matches(grp_name, 'D&D|Church Education|Faith Formation', 'i')
GROUP BY ALL
