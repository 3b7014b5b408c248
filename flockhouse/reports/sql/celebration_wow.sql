-- Weekly check-ins beside those of the week before.
WITH neighbours AS (
    SELECT year, week_of_year, current_week: count(*),
           previous_week: CASE WHEN if(week_of_year = 1, lag(year) OVER in_order = year - 1,
                                       lag((year, week_of_year)) OVER in_order = (year, week_of_year - 1))
                               THEN lag(count(*)) OVER in_order END
    FROM dated_checkins
    GROUP BY year, week_of_year
    WINDOW in_order AS (ORDER BY year, week_of_year)
)
SELECT *, wow_change_pct: round(100 * (current_week - previous_week) / previous_week, 1)
FROM neighbours
