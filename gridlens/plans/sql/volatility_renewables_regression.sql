WITH
stg_prices AS (SELECT objectid, datetime, dalmp, rtlmp FROM node_prices WHERE iso = 'E'),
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
),
load_vol AS (
  SELECT *,
    stddev_samp(dalmp) OVER (PARTITION BY marketday) AS dsd,
    stddev_samp(dalmp) OVER (PARTITION BY month(marketday)) AS msd
  FROM load_rows
),
wind_rows AS (
  SELECT b.*, f.value AS fc, w.w AS act
  FROM base b
  LEFT JOIN fc f ON f.datetime = b.datetime AND f.datatypeid = 9285
  LEFT JOIN w ON w.datetime = b.datetime
),
solar_rows AS (
  SELECT b.*, f.value AS fc, s.s AS act
  FROM base b
  LEFT JOIN fc f ON f.datetime = b.datetime AND f.datatypeid = 662
  LEFT JOIN s ON s.datetime = b.datetime
),
fact AS (
  SELECT cal_id AS datetime_id, 135690 AS generation_type_id, CAST(CAST(dsd AS DECIMAL(22,8)) AS DECIMAL(10,2)) AS daily_dalmp_stddev,
    CAST(CAST(msd AS DECIMAL(22,8)) AS DECIMAL(10,2)) AS monthly_dalmp_stddev, CAST(lf AS DECIMAL(10,2)) AS load_forecast, CAST(ld AS DECIMAL(10,2)) AS rt_load,
    NULL::DECIMAL(10,2) AS wind_gen_real, NULL::DECIMAL(10,2) AS solar_gen_real
  FROM load_vol
  UNION ALL
  SELECT cal_id, 135688, NULL, NULL, NULL, NULL, CAST(CAST(act AS DECIMAL(22,8)) AS DECIMAL(10,2)), NULL FROM wind_rows
  UNION ALL
  SELECT cal_id, 135689, NULL, NULL, NULL, NULL, NULL, CAST(CAST(act AS DECIMAL(22,8)) AS DECIMAL(10,2)) FROM solar_rows
),
combos AS (
  SELECT c.cal_id, c.datetime, c.marketday, l.rt_load, l.daily_dalmp_stddev, l.generation_type_id AS l_type,
    wi.wind_gen_real, so.solar_gen_real
  FROM cal c
  LEFT JOIN (SELECT * FROM fact WHERE generation_type_id = 135690) l ON l.datetime_id = c.cal_id
  LEFT JOIN (SELECT * FROM fact WHERE generation_type_id = 135688) wi ON wi.datetime_id = c.cal_id
  LEFT JOIN (SELECT * FROM fact WHERE generation_type_id = 135689) so ON so.datetime_id = c.cal_id
),
vvr AS (SELECT marketday,
  CAST(sum(daily_dalmp_stddev) AS DOUBLE) / nullif(count(daily_dalmp_stddev), 0) AS daily_price_volatility,
  100 * CAST(sum(coalesce(wind_gen_real, 0) + coalesce(solar_gen_real, 0)) AS DOUBLE)
    / CAST(nullif(sum(rt_load), 0) AS DOUBLE) AS renewables_share_perc
FROM combos WHERE l_type IS NOT NULL GROUP BY marketday
)
SELECT count(*) AS days,
  CASE WHEN count(*) >= 2 AND var_pop(renewables_share_perc) > 0
    THEN regr_intercept(daily_price_volatility, renewables_share_perc) END AS intercept,
  CASE WHEN count(*) >= 2 AND var_pop(renewables_share_perc) > 0
    THEN regr_slope(daily_price_volatility, renewables_share_perc) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(renewables_share_perc) > 0 AND var_pop(daily_price_volatility) > 0
    THEN regr_r2(daily_price_volatility, renewables_share_perc) END AS r2
FROM vvr WHERE daily_price_volatility IS NOT NULL AND renewables_share_perc IS NOT NULL
