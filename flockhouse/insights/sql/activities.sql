-- Presences, check-ins and shifts of identified people up to 2026-03-15.
SELECT member_key, full_date, kind
FROM (SELECT member_key, date_key, 'meeting' AS kind FROM fact_cg_attendance WHERE attended = 1
      UNION ALL SELECT member_key, date_key, 'checkin' FROM fact_celebration_attendance
      UNION ALL SELECT member_key, date_key, 'shift' FROM fact_serving)
JOIN dim_date USING (date_key)
WHERE member_key IS NOT NULL AND date_key <= 20260315
