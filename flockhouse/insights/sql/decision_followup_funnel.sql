-- People per year of first decision, and how far they got by 2026-03-15.
WITH deciders AS (
    SELECT nd_user_key AS person, min(nd_submitted_at) AS decided_on
    FROM raw_new_decisions
    WHERE nd_user_key IS NOT NULL AND nd_submitted_at BETWEEN '2020-01-01' AND '2026-03-15'
    GROUP BY ALL
), courses AS (
    SELECT person, decided_on, min(dc_started_at) AS started_on,
           min(dc_completed_at) FILTER (dc_workflow_completion = 'Completed'
                                        AND dc_completed_at BETWEEN dc_started_at AND '2026-03-15') AS completed_on
    FROM deciders
    LEFT JOIN raw_discipleship_completion ON dc_user_key = person AND dc_started_at BETWEEN decided_on AND '2026-03-15'
    GROUP BY ALL
)
SELECT decision_year: year(decided_on)::INT, decided: count(*), started: count(started_on),
       completed: count(completed_on),
       served: count(*) FILTER (EXISTS (FROM raw_serving_attendance
                                        WHERE sa_user_key = person
                                          AND sa_service_date BETWEEN completed_on AND '2026-03-15'))
FROM courses
GROUP BY decision_year
