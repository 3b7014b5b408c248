-- Row counts of raw tables and of the star tables made from them.
UNPIVOT (
    SELECT raw_users: (SELECT count(*) FROM raw_users),
           dim_member: (SELECT count(*) FROM dim_member),
           "raw_groups (CG)": (SELECT count(*) FROM raw_groups WHERE grp_type_key = 137505),
           dim_cell_group: (SELECT count(*) FROM dim_cell_group),
           raw_new_decisions: (SELECT count(*) FROM raw_new_decisions),
           fact_decisions: (SELECT count(*) FROM fact_decisions),
           raw_discipleship_completion: (SELECT count(*) FROM raw_discipleship_completion),
           fact_discipleship: (SELECT count(*) FROM fact_discipleship),
           raw_checkin_attendance: (SELECT count(*) FROM raw_checkin_attendance),
           fact_celebration_attendance: (SELECT count(*) FROM fact_celebration_attendance),
           raw_serving_attendance: (SELECT count(*) FROM raw_serving_attendance),
           fact_serving: (SELECT count(*) FROM fact_serving)
) ON COLUMNS(*) INTO NAME source VALUE row_count
