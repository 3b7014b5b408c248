-- Raw register lines, and what became of them.
UNPIVOT (
    SELECT "raw CG attendance records": count(*),
           fact_cg_attendance: (SELECT count(*) FROM fact_cg_attendance),
           rejected: count(reject_reason),
           superseded: count(*) - count(reject_reason)
                       - count(DISTINCT (member_key, event_key)) FILTER (reject_reason IS NULL)
    FROM cell_register_lines
) ON COLUMNS(*) INTO NAME source VALUE row_count
