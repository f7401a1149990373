WITH latest AS (
  SELECT objectid, datetime,
    arg_max_null(dalmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) AS dalmp,
    arg_max_null(rtlmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) AS rtlmp
  FROM node_prices WHERE iso = 'E' GROUP BY objectid, datetime
),
days AS (SELECT datetime, min(marketday) AS marketday FROM market_hours WHERE iso = 'ERCOT' GROUP BY datetime),
prices AS (SELECT datetime, CAST(sum(dalmp) AS DOUBLE) / count(dalmp) AS price FROM latest WHERE dalmp IS NOT NULL GROUP BY datetime),
output AS (
  SELECT datatypeid, date_trunc('hour', datetime + INTERVAL 3599 SECOND) AS datetime,
    CAST(sum(value) AS DOUBLE) / count(value) AS output
  FROM gen_readings WHERE objectid = 10000712973 AND datatypeid IN (16, 650) AND value IS NOT NULL
  GROUP BY ALL
),
monthly AS (
  SELECT CAST(date_trunc('month', marketday) AS DATE) AS month, datatypeid, count(*) AS hours,
    avg(price) AS mean_price, sum(price * output) AS earned, sum(output) AS output
  FROM output JOIN days USING (datetime) JOIN prices USING (datetime)
  GROUP BY ALL
)
SELECT month, datatypeid, hours, mean_price, CASE WHEN output > 0 THEN earned / output END AS capture_price,
  CASE WHEN mean_price > 0 AND output > 0 THEN earned / output / mean_price END AS value_factor
FROM monthly
