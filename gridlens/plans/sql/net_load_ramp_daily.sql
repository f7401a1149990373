WITH ld AS (SELECT datetime, rtload AS ld FROM zone_loads WHERE objectid = 10000712973),
w AS (
  SELECT date_trunc('hour', datetime + INTERVAL 3599 SECOND) AS datetime, avg(value) AS w
  FROM gen_readings WHERE objectid = 10000712973 AND datatypeid = 16 GROUP BY 1
),
s AS (
  SELECT date_trunc('hour', datetime + INTERVAL 3599 SECOND) AS datetime, avg(value) AS s
  FROM gen_readings WHERE objectid = 10000712973 AND datatypeid = 650 GROUP BY 1
),
hours AS (SELECT DISTINCT datetime FROM market_hours WHERE iso = 'ERCOT'),
lm AS (SELECT datetime, avg(ld) AS l FROM ld GROUP BY datetime),
net AS (
  SELECT h.datetime, CAST(l - w - s AS DOUBLE) AS net
  FROM hours h LEFT JOIN lm USING (datetime) LEFT JOIN w USING (datetime) LEFT JOIN s USING (datetime)
),
ramps AS (
  SELECT a.datetime, a.net - b.net AS ramp
  FROM net a JOIN net b ON b.datetime = a.datetime - INTERVAL 1 HOUR
  WHERE a.net IS NOT NULL AND b.net IS NOT NULL
),
days AS (SELECT DISTINCT datetime, marketday FROM market_hours WHERE iso = 'ERCOT')
SELECT marketday, count(*) AS ramp_hours, max(ramp) AS max_ramp_up, min(ramp) AS max_ramp_down
FROM ramps JOIN days USING (datetime)
GROUP BY marketday
