-- Raw register lines of any kind of group. `attendee` is the person if they were marked present.
SELECT grp_name, grp_type_key, grp_tag_ministry, event_startdatetime, att_status, congregation_label,
       if(att_status = '1', att_user_key, NULL) AS attendee
FROM raw_groups
JOIN raw_events ON event_group_key = grp_id
JOIN raw_attendance ON att_event_key = event_id
LEFT JOIN labelled_members ON member_key = att_user_key
