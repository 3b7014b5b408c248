-- One row per check-in at a known service. The patterns are in the order of the congregations' keys.
WITH services AS (
    SELECT ce_id, ce_name,
           list_position([regexp_matches(ce_name, hints, 'i') FOR hints IN
               ['english| EN ', 'bahasa| BM ', 'chinese| CN ', 'myanmar| MM ', 'nepali| NP ', 'tamil| TM ',
                'filipino| FP ', 'nextgen|NXG']], true) AS congregation_key
    FROM raw_checkin_events
)
SELECT checkin_key: ca_id, member_key: ca_user_key,
       date_key: strftime(make_timestamp(epoch_us(ca_created_at)), '%Y%m%d')::INT,
       kind: ca_kind, service_name: ce_name, congregation_key
FROM raw_checkin_attendance
JOIN services ON ce_id = ca_ce_key
