-- Fact rows whose key is missing from its dimension.
UNPIVOT (
    SELECT "fact_cg_attendance: missing date_key":
               (SELECT count(*) FROM fact_cg_attendance ANTI JOIN dim_date USING (date_key)),
           "fact_cg_attendance: missing member_key":
               (SELECT count(*) FROM fact_cg_attendance ANTI JOIN dim_member USING (member_key)),
           "fact_cg_attendance: missing cg_key":
               (SELECT count(*) FROM fact_cg_attendance ANTI JOIN dim_cell_group USING (cg_key)),
           "fact_decisions: missing member_key":
               (SELECT count(member_key) FROM fact_decisions ANTI JOIN dim_member USING (member_key)),
           "fact_celebration_attendance: missing member_key":
               (SELECT count(member_key) FROM fact_celebration_attendance ANTI JOIN dim_member USING (member_key)),
           "fact_serving: missing member_key":
               (SELECT count(member_key) FROM fact_serving ANTI JOIN dim_member USING (member_key))
) ON COLUMNS(*) INTO NAME check_name VALUE orphan_count
