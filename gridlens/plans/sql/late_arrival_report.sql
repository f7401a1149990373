SELECT feed, day, count(*) AS rows, count(*) FILTER (WHERE delay > 24) AS late_rows,
  max(delay) AS max_delay_hours
FROM (
  SELECT 'node_prices' AS feed, CAST(datetime AS DATE) AS day,
    date_diff('microsecond', datetime, received_at) / 3600000000.0 AS delay FROM node_prices
  UNION ALL
  SELECT 'gen_readings', CAST(datetime AS DATE), date_diff('microsecond', datetime, received_at) / 3600000000.0
  FROM gen_readings
) GROUP BY feed, day
