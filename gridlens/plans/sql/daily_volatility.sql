WITH stg_prices AS (SELECT objectid, datetime, dalmp, rtlmp FROM node_prices WHERE iso = 'E'),
cal AS (
  SELECT row_number() OVER (ORDER BY datetime, marketday, onpeak, offpeak, wepeak, wdpeak) AS cal_id, *
  FROM (SELECT DISTINCT datetime, marketday, onpeak, offpeak, wepeak, wdpeak FROM market_hours WHERE iso = 'ERCOT')
),
fc AS (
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
fcs AS (SELECT * FROM fc),
load_rows AS (
  SELECT b.*, lf.value AS lf, wf.value AS wf, sf.value AS sf, ld.ld, w.w, s.s
  FROM base b
  LEFT JOIN fcs lf ON lf.datetime = b.datetime AND lf.datatypeid = 19060
  LEFT JOIN fcs wf ON wf.datetime = b.datetime AND wf.datatypeid = 9285
  LEFT JOIN fcs sf ON sf.datetime = b.datetime AND sf.datatypeid = 662
  LEFT JOIN ld ON ld.datetime = b.datetime
  LEFT JOIN w ON w.datetime = b.datetime
  LEFT JOIN s ON s.datetime = b.datetime
)
SELECT marketday, stddev_samp(dalmp) AS dalmp_stddev
FROM load_rows GROUP BY marketday
