-- One row per shift.
SELECT serving_key: sa_id, member_key: sa_user_key, date_key: strftime(sa_service_date, '%Y%m%d')::INT,
       team_name: sa_team_name, ministry: sa_service_type, "position": sa_position
FROM raw_serving_attendance
