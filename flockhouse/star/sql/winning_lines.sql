-- The register line that counts for each person and meeting.
SELECT * EXCLUDE (reject_reason)
FROM cell_register_lines
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY member_key, event_key ORDER BY job_date DESC NULLS LAST, attended DESC, user_role
) = 1
