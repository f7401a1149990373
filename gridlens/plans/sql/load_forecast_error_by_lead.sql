WITH cal_hours AS (SELECT DISTINCT datetime FROM market_hours WHERE iso = 'ERCOT'),
spans AS (SELECT objectid, min(datetime) AS lo, max(datetime) AS hi FROM zone_loads GROUP BY objectid),
vals AS (
  SELECT objectid, datetime, avg(rtload) AS rtload
  FROM (SELECT DISTINCT objectid, datetime, rtload FROM zone_loads WHERE rtload IS NOT NULL)
  GROUP BY objectid, datetime
),
clean AS (
  SELECT s.objectid, c.datetime, CAST(v.rtload AS DOUBLE) AS rtload
  FROM spans s JOIN cal_hours c ON c.datetime BETWEEN s.lo AND s.hi
  LEFT JOIN vals v ON v.objectid = s.objectid AND v.datetime = c.datetime
),
f AS (
  SELECT DISTINCT * FROM series_forecasts
  WHERE datatypeid = 19060 AND value IS NOT NULL AND publishdate IS NOT NULL
),
pairs AS (
  SELECT f.objectid, CAST(floor(date_diff('microsecond', f.publishdate, f.datetime) / 3600000000.0) AS BIGINT) AS lead_hours,
    CAST(f.value AS DOUBLE) AS forecast, c.rtload AS actual
  FROM f JOIN clean c ON c.objectid = f.objectid AND c.datetime = f.datetime
  WHERE c.rtload IS NOT NULL AND c.rtload <> 0
)
SELECT objectid, lead_hours, count(*) AS pairs, avg(abs(actual - forecast)) AS mae,
  avg(abs(actual - forecast) / actual * 100) AS mape, avg(forecast - actual) AS bias
FROM pairs GROUP BY objectid, lead_hours
