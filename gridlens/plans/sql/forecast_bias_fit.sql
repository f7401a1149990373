WITH fc AS (
  SELECT objectid, datatypeid, datetime, value, publishdate FROM series_forecasts
  WHERE objectid = 10000712973 AND datatypeid IN (19060, 9285, 662)
),
w AS (
  SELECT date_trunc('hour', datetime + INTERVAL 3599 SECOND) AS datetime, avg(value) AS w
  FROM gen_readings WHERE objectid = 10000712973 AND datatypeid = 16 GROUP BY 1
),
s AS (
  SELECT date_trunc('hour', datetime + INTERVAL 3599 SECOND) AS datetime, avg(value) AS s
  FROM gen_readings WHERE objectid = 10000712973 AND datatypeid = 650 GROUP BY 1
),
latest AS (
  SELECT * FROM fc f WHERE datatypeid IN (9285, 662) AND value IS NOT NULL AND publishdate IS NOT DISTINCT FROM (
    SELECT max(publishdate) FROM fc g WHERE g.datatypeid = f.datatypeid AND g.datetime = f.datetime)
),
act AS (
  SELECT datetime, 9285 AS datatypeid, w AS y FROM w WHERE w IS NOT NULL
  UNION ALL SELECT datetime, 662, s FROM s WHERE s IS NOT NULL
),
pairs AS (SELECT l.datatypeid, CAST(l.value AS DOUBLE) AS x, CAST(a.y AS DOUBLE) AS y FROM latest l JOIN act a USING (datetime, datatypeid))
SELECT datatypeid, count(*) AS pairs,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope
FROM pairs GROUP BY datatypeid
