-- Every joining of a cell group.
SELECT member_user_key AS member_key, member_joined_date, member_id, cg_key, leader_member_key, congregation_key
FROM raw_group_membership
JOIN dim_cell_group ON cg_key = member_grp_key
