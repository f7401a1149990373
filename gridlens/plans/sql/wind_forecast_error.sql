WITH cal AS (
  SELECT row_number() OVER (ORDER BY datetime, marketday, onpeak, offpeak, wepeak, wdpeak) AS cal_id, *
  FROM (SELECT DISTINCT datetime, marketday, onpeak, offpeak, wepeak, wdpeak FROM market_hours WHERE iso = 'ERCOT')
),
fc AS (
  SELECT objectid, datatypeid, datetime, value, publishdate FROM series_forecasts
  WHERE objectid = 10000712973 AND datatypeid IN (19060, 9285, 662)
),
w AS (
  SELECT date_trunc('hour', datetime + INTERVAL 3599 SECOND) AS datetime, avg(value) AS w
  FROM gen_readings WHERE objectid = 10000712973 AND datatypeid = 16 GROUP BY 1
)
SELECT c.datetime, f.value AS forecast, CAST(a.w AS DOUBLE) AS actual,
  abs(CAST(a.w AS DOUBLE) - CAST(f.value AS DOUBLE)) / CAST(nullif(f.value, 0) AS DOUBLE) * 100 AS perc_error
FROM cal c
JOIN fc f ON f.datetime = c.datetime AND f.datatypeid = 9285
JOIN w a ON a.datetime = c.datetime
