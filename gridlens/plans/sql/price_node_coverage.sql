WITH main AS (SELECT * FROM node_prices WHERE iso = 'E'),
cal AS (SELECT DISTINCT datetime FROM market_hours WHERE iso = 'ERCOT'),
spans AS (SELECT objectid, min(datetime) AS first_hour, max(datetime) AS last_hour FROM main GROUP BY objectid)
SELECT s.objectid, s.first_hour, s.last_hour,
  (SELECT count(DISTINCT m.datetime) FROM main m JOIN cal c ON c.datetime = m.datetime
   WHERE m.objectid = s.objectid AND m.dalmp IS NOT NULL) AS priced_hours,
  (SELECT count(*) FROM cal c WHERE c.datetime BETWEEN s.first_hour AND s.last_hour) AS expected_hours
FROM spans s
