-- Groups with someone present, and pairs of group and person, per year and congregation.
SELECT year, congregation_label, cg_count: count(DISTINCT cg_key),
       total_cg_members: count(DISTINCT (cg_key, member_key))
FROM dated_attendance
WHERE congregation_label IS NOT NULL AND attended = 1
GROUP BY ALL
