-- one row per observed UTC date with calendar attributes
WITH d AS (
  SELECT DISTINCT CAST(to_timestamp(time_stamp) AT TIME ZONE 'UTC' AS DATE) AS full_date
  FROM shop_events WHERE time_stamp IS NOT NULL
)
SELECT strftime(full_date, '%Y%m%d') AS date_id, full_date,
       dayname(full_date) AS date_of_week, strftime(full_date, '%a') AS date_of_week_short,
       CASE WHEN dayofweek(full_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS is_weekday_or_weekend,
       CAST(day(full_date) AS INTEGER) AS day_of_month, CAST(dayofyear(full_date) AS INTEGER) AS day_of_year,
       CAST(strftime(full_date, '%U') AS INTEGER) AS week_of_year,
       CAST(quarter(full_date) AS INTEGER) AS quarter_number, CAST(year(full_date) AS INTEGER) AS year_number,
       strftime(full_date, '%Y%m') AS year_month
FROM d
