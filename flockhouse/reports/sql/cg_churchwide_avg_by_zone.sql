-- Every zone with the mean over all zones.
SELECT DISTINCT zone, (SELECT max(all_zones_avg) FROM cg_avg_by_zone) AS avg_weekly_attendance
FROM dim_cell_group
WHERE EXISTS (FROM cg_avg_by_zone)
