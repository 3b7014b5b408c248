-- Yearly attendance at each level of the hierarchy.
SELECT year, ['subzone', 'zone', 'district', 'church'][1 + bit_count(grouping(district, zone, subzone))] AS level,
       district, zone, subzone, total_attended: sum(attended)::BIGINT, total_records: count(*),
       unique_attendees: count(DISTINCT if(attended = 1, member_key, NULL)),
       attendance_rate_pct: round(100 * total_attended / total_records, 1)
FROM dated_attendance
GROUP BY year, ROLLUP (district, zone, subzone)
