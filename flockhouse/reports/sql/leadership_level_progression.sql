-- The people who did each leadership level, and those who did all levels up to it.
WITH done AS (
    SELECT DISTINCT attendee, level
    FROM course_lines
    JOIN range(1, 4) levels(level) ON regexp_matches(lower(grp_tag_ministry), 'level ' || level || '($|[^0-9])')
    WHERE grp_type_key = 147987 AND attendee IS NOT NULL
), climbed AS (
    SELECT *, row_number() OVER (PARTITION BY attendee ORDER BY level) = level AS has_all_lower
    FROM done
)
SELECT level::INT AS level, completed_count: count(attendee), with_lower_levels: count(*) FILTER (has_all_lower)
FROM range(1, 4) levels(level)
LEFT JOIN climbed USING (level)
GROUP BY ALL
