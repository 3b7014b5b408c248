-- One row per decision form.
SELECT decision_key: nd_id, member_key: nd_user_key, date_key: strftime(nd_submitted_at, '%Y%m%d')::INT,
       form_id: nd_form_submitted, form_title: nd_form_title,
       congregation_key: (SELECT person.congregation_key FROM dim_member person WHERE person.member_key = nd_user_key),
       reason: nd_reason
FROM raw_new_decisions
