-- devices of each first month that are active so many months later
WITH active AS (
  SELECT DISTINCT device_id, date_trunc('month', to_timestamp(time_stamp) AT TIME ZONE 'UTC') AS m FROM shop_events
), cohorts AS (SELECT device_id, min(m) AS first FROM active GROUP BY device_id)
SELECT strftime(first, '%Y%m') AS cohort_month, CAST(date_diff('month', first, m) AS INTEGER) AS months_later, count(*) AS devices
FROM active JOIN cohorts USING (device_id) GROUP BY ALL
