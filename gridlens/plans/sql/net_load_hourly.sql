WITH fc AS (
  SELECT objectid, datatypeid, datetime, value, publishdate FROM series_forecasts
  WHERE objectid = 10000712973 AND datatypeid IN (19060, 9285, 662)
),
ld AS (SELECT datetime, rtload AS ld FROM zone_loads WHERE objectid = 10000712973),
w AS (
  SELECT date_trunc('hour', datetime + INTERVAL 3599 SECOND) AS datetime, avg(value) AS w
  FROM gen_readings WHERE objectid = 10000712973 AND datatypeid = 16 GROUP BY 1
),
s AS (
  SELECT date_trunc('hour', datetime + INTERVAL 3599 SECOND) AS datetime, avg(value) AS s
  FROM gen_readings WHERE objectid = 10000712973 AND datatypeid = 650 GROUP BY 1
),
latest AS (
  SELECT * FROM fc f WHERE publishdate IS NOT DISTINCT FROM (
    SELECT max(publishdate) FROM fc g WHERE g.datatypeid = f.datatypeid AND g.datetime = f.datetime)
),
fcm AS (
  SELECT datetime,
    avg(CASE WHEN datatypeid = 19060 THEN value END) AS lf,
    avg(CASE WHEN datatypeid = 9285 THEN value END) AS wf,
    avg(CASE WHEN datatypeid = 662 THEN value END) AS sf
  FROM latest GROUP BY datetime
),
hours AS (SELECT DISTINCT datetime FROM market_hours WHERE iso = 'ERCOT'),
lm AS (SELECT datetime, avg(ld) AS l FROM ld GROUP BY datetime)
SELECT h.datetime, CAST(l - w - s AS DOUBLE) AS net_load_rt, CAST(lf - wf - sf AS DOUBLE) AS net_load_forecast
FROM hours h LEFT JOIN lm USING (datetime) LEFT JOIN w USING (datetime) LEFT JOIN s USING (datetime)
LEFT JOIN fcm USING (datetime)
