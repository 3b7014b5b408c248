-- Church members without a cell-group presence in the six months up to 2026-03-15.
WITH lost AS (
    SELECT congregation_label AS label
    FROM labelled_members person
    ANTI JOIN fact_cg_attendance line
        ON line.member_key = person.member_key AND attended = 1 AND date_key BETWEEN 20250915 AND 20260315
    WHERE user_status = 'active' AND membership = 'Church Member'
), counted AS (
    SELECT congregation_label, total_people, church_members,
           (SELECT count(*) FROM lost WHERE label IS NOT DISTINCT FROM congregation_label) AS lost_sheep
    FROM membership_ratio
)
SELECT *, round(100 * lost_sheep / total_people, 1) AS lost_sheep_pct
FROM counted
