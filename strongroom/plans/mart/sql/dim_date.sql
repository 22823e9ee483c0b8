SELECT
    strftime(d, '%Y%m%d')::INT AS date_id,
    d AS calendar_date,
    year(d)::INT AS year,
    quarter(d)::INT AS quarter,
    month(d)::INT AS month,
    monthname(d) AS month_name,
    (count(*) FILTER (dayofweek(d) = 0 OR dayofyear(d) = 1)
        OVER (PARTITION BY year(d) ORDER BY d))::INT AS week_of_year,
    day(d)::INT AS day_of_month,
    (dayofweek(d) + 1)::INT AS day_of_week,
    dayname(d) AS day_name,
    (dayname(d) IN ('Saturday', 'Sunday'))::INT AS is_weekend,
    (strftime(d, '%m-%d') IN ('01-01', '04-30', '05-01', '09-02'))::INT AS is_public_holiday,
    strftime(d, '%Y-%m') AS year_month,
    date_trunc('month', d)::DATE AS month_start_date,
    last_day(d) AS month_end_date
FROM (SELECT unnest(range(DATE '2015-01-01', DATE '2031-01-01', INTERVAL 1 DAY))::DATE AS d)
