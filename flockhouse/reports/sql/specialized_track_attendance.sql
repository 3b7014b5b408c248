-- Who came to each specialized track, who enrolled, and who enrolled but never came.
WITH tracks(track) AS (
    VALUES ('D&D'), ('Church Education'), ('Faith Formation')
), came AS (
    SELECT DISTINCT track, attendee
    FROM course_lines
    JOIN tracks ON contains(lower(grp_name), lower(track))
    WHERE grp_type_key = 147987
), enrolled AS (
    SELECT DISTINCT track, member_user_key
    FROM raw_group_membership
    JOIN raw_groups ON grp_id = member_grp_key
    JOIN tracks ON contains(lower(grp_name), lower(track))
    WHERE grp_type_key = 147987
), people AS (
    SELECT coalesce(came.track, enrolled.track) AS track, attendee, member_user_key
    FROM came
    FULL JOIN enrolled ON came.track = enrolled.track AND attendee = member_user_key
)
SELECT track, attended_count: count(attendee), enrolled_count: count(member_user_key),
       never_attended_count: count(member_user_key) FILTER (attendee IS NULL)
FROM tracks
LEFT JOIN people USING (track)
GROUP BY track
