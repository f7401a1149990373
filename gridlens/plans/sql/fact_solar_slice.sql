WITH stg_prices AS (SELECT objectid, datetime, dalmp, rtlmp FROM node_prices WHERE iso = 'E'),
cal AS (
  SELECT row_number() OVER (ORDER BY datetime, marketday, onpeak, offpeak, wepeak, wdpeak) AS cal_id, *
  FROM (SELECT DISTINCT datetime, marketday, onpeak, offpeak, wepeak, wdpeak FROM market_hours WHERE iso = 'ERCOT')
),
fc AS (
  SELECT objectid, datatypeid, datetime, value, publishdate FROM series_forecasts
  WHERE objectid = 10000712973 AND datatypeid IN (19060, 9285, 662)
),
s AS (
  SELECT date_trunc('hour', datetime + INTERVAL 3599 SECOND) AS datetime, avg(value) AS s
  FROM gen_readings WHERE objectid = 10000712973 AND datatypeid = 650 GROUP BY 1
),
pn_members AS (SELECT DISTINCT as_of, objectid, objectname, zone FROM market_objects WHERE objecttype = 'price_node'),
pn_clean AS (
  SELECT * FROM pn_members
  WHERE (as_of, objectid) IN (SELECT (as_of, objectid) FROM pn_members GROUP BY as_of, objectid HAVING count(*) = 1)
),
nodes AS (SELECT DISTINCT objectid FROM pn_clean),
lz_members AS (SELECT DISTINCT as_of, objectid, objectname, zone FROM market_objects WHERE objecttype = 'load_zone'),
zone_current AS (
  SELECT 1 AS one FROM (
    SELECT as_of FROM lz_members WHERE objectid = 10000712973 GROUP BY as_of HAVING count(*) = 1 LIMIT 1
  )
),
base AS (
  SELECT c.cal_id, c.datetime, c.marketday, p.objectid, p.dalmp, p.rtlmp
  FROM stg_prices p
  JOIN cal c ON p.datetime = c.datetime
  JOIN nodes n ON p.objectid = n.objectid
  CROSS JOIN zone_current
),
solar_rows AS (
  SELECT b.*, f.value AS fc, s.s AS act
  FROM base b
  LEFT JOIN fc f ON f.datetime = b.datetime AND f.datatypeid = 662
  LEFT JOIN s ON s.datetime = b.datetime
)
SELECT datetime, objectid, CAST(dalmp AS DECIMAL(10,2)) AS dalmp, CAST(rtlmp AS DECIMAL(10,2)) AS rtlmp,
  CAST(fc AS DECIMAL(10,2)) AS solar_gen_forecast, CAST(CAST(act AS DECIMAL(22,8)) AS DECIMAL(10,2)) AS solar_gen_real
FROM solar_rows
