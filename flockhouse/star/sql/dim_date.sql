-- One row per day from 2020 to 2030.
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS full_date,
       year(day)::INT AS year, quarter(day)::INT AS quarter, month(day)::INT AS month,
       rpad(monthname(day), 9, ' ') AS month_name, weekofyear(day)::INT AS week_of_year,
       day(day)::INT AS day_of_month, rpad(dayname(day), 9, ' ') AS day_name, dayofweek(day)::INT AS day_of_week,
       if(isodow(day) > 5, 'Weekend', 'Weekday') AS weekend_flag
FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) days(day)
