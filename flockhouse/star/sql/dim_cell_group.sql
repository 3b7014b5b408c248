-- One row per cell group.
SELECT cg_key: grp_id, cg_name: grp_name, zone: grp_tag_zone, district: grp_tag_district, subzone: grp_tag_subzone,
       zone_leader: grp_zone_leader, leader_member_key: grp_leader_user_key, age_group: grp_tag_age_group,
       frequency: grp_tag_freq, cg_size: grp_size,
       status: coalesce(MAP {'ARCHIEVED': 'Archived', 'NEW': 'New'}[grp_status], 'Active'),
       congregation_key
FROM raw_groups
LEFT JOIN dim_congregation ON congregation_code = left(grp_tag_congregation, 2)
WHERE grp_type_key = 137505
