-- Newcomers per year of arrival, and the steps they took by 2026-03-15.
WITH arrivals AS (
    SELECT member_key AS newcomer, min(date_key) AS arrival
    FROM fact_celebration_attendance
    WHERE member_key IS NOT NULL AND kind = 'Guest' AND date_key BETWEEN 20200101 AND 20260315
    GROUP BY ALL
), steps AS (
    SELECT arrival // 10000 AS cohort_year,
           EXISTS (FROM fact_discipleship
                   WHERE member_key = newcomer AND status = 'Completed'
                     AND completed_date_key BETWEEN arrival AND 20260315) AS finished,
           EXISTS (FROM cell_joinings
                   WHERE member_key = newcomer AND strftime(make_timestamp(epoch_us(member_joined_date)), '%Y%m%d')::INT
                         BETWEEN arrival AND 20260315) AS joined
    FROM arrivals
)
SELECT cohort_year, newcomers: count(*), completed_track: count_if(finished)::BIGINT,
       joined_cg: count_if(joined)::BIGINT, assimilated: count_if(finished AND joined)::BIGINT,
       assimilation_pct: round(100 * assimilated / newcomers, 1)
FROM steps
GROUP BY cohort_year
