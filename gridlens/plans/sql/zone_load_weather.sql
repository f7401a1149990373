WITH vals AS (
  SELECT objectid, datetime, avg(rtload) AS rtload
  FROM (SELECT DISTINCT objectid, datetime, rtload FROM zone_loads WHERE rtload IS NOT NULL)
  GROUP BY objectid, datetime
),
days AS (SELECT datetime, min(marketday) AS marketday FROM market_hours WHERE iso = 'ERCOT' GROUP BY datetime),
loads AS (
  SELECT v.objectid, v.datetime, d.marketday, CAST(v.rtload AS DOUBLE) AS rtload
  FROM vals v JOIN days d ON d.datetime = v.datetime
),
warmth AS (
  SELECT objectid, datetime, CAST(avg(temperature) AS DOUBLE) AS temperature
  FROM (SELECT DISTINCT objectid, datetime, temperature FROM weather WHERE temperature IS NOT NULL)
  GROUP BY objectid, datetime
),
warm_days AS (
  SELECT objectid, marketday, count(*) AS temperature_hours, avg(temperature) AS mean_temperature,
    min(temperature) AS min_temperature, max(temperature) AS max_temperature
  FROM warmth JOIN days USING (datetime) GROUP BY objectid, marketday
),
load_days AS (
  SELECT objectid, marketday, count(*) AS load_hours, avg(rtload) AS mean_load FROM loads GROUP BY objectid, marketday
)
SELECT objectid, marketday, load_hours, mean_load, coalesce(temperature_hours, 0) AS temperature_hours,
  mean_temperature, min_temperature, max_temperature
FROM load_days LEFT JOIN warm_days USING (objectid, marketday)
