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
days AS (SELECT datetime, min(marketday) AS marketday FROM market_hours WHERE iso = 'ERCOT' GROUP BY datetime)
SELECT objectid, marketday, count(*) AS hours, avg(rtload) AS mean_load, max(rtload) AS peak_load,
  arg_min(datetime, (-rtload, datetime)) AS peak_hour
FROM clean JOIN days USING (datetime)
WHERE rtload IS NOT NULL
GROUP BY objectid, marketday
