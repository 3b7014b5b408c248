-- The people present in the six months up to 2025-09-15, and whether they stayed away for the next six.
SELECT member_key, lapsed: max(date_key) <= 20250915
FROM fact_cg_attendance
WHERE attended = 1 AND date_key BETWEEN 20250316 AND 20260315
GROUP BY member_key
HAVING min(date_key) <= 20250915
