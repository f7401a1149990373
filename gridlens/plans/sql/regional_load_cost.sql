WITH RECURSIVE vals AS (
  SELECT objectid, datetime, avg(rtload) AS rtload
  FROM (SELECT DISTINCT objectid, datetime, rtload FROM zone_loads WHERE rtload IS NOT NULL)
  GROUP BY objectid, datetime
),
days AS (SELECT datetime, min(marketday) AS marketday FROM market_hours WHERE iso = 'ERCOT' GROUP BY datetime),
loads AS (
  SELECT v.objectid, v.datetime, d.marketday, CAST(v.rtload AS DOUBLE) AS rtload
  FROM vals v JOIN days d ON d.datetime = v.datetime
),
listed AS (
  SELECT DISTINCT as_of, objectid, objectname, zone FROM market_objects WHERE objecttype = 'load_zone'
),
listings AS (
  SELECT *, row_number() OVER (PARTITION BY objectid ORDER BY as_of) AS turn
  FROM (SELECT * FROM listed QUALIFY count(*) OVER (PARTITION BY as_of, objectid) = 1)
),
-- The version in force after each listing: a new one only where a non-null name or zone changed.
current AS (
  SELECT objectid, turn, objectname, zone, as_of AS valid_from FROM listings WHERE turn = 1
  UNION ALL
  SELECT l.objectid, l.turn,
    CASE WHEN coalesce(l.objectname <> c.objectname OR l.zone <> c.zone, l.objectname <> c.objectname, l.zone <> c.zone, false) THEN l.objectname ELSE c.objectname END,
    CASE WHEN coalesce(l.objectname <> c.objectname OR l.zone <> c.zone, l.objectname <> c.objectname, l.zone <> c.zone, false) THEN l.zone ELSE c.zone END,
    CASE WHEN coalesce(l.objectname <> c.objectname OR l.zone <> c.zone, l.objectname <> c.objectname, l.zone <> c.zone, false) THEN l.as_of ELSE c.valid_from END
  FROM current c JOIN listings l ON l.objectid = c.objectid AND l.turn = c.turn + 1
),
starts AS (SELECT DISTINCT objectid, zone, valid_from FROM current),
versions AS (SELECT *, lead(valid_from) OVER (PARTITION BY objectid ORDER BY valid_from) AS valid_to FROM starts),
latest AS (
  SELECT objectid, datetime,
    arg_max_null(dalmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) AS dalmp,
    arg_max_null(rtlmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) AS rtlmp
  FROM node_prices WHERE iso = 'E' GROUP BY objectid, datetime
),
node_listings AS (
  SELECT * FROM (SELECT DISTINCT as_of, objectid, objectname, zone FROM market_objects WHERE objecttype = 'price_node')
  QUALIFY count(*) OVER (PARTITION BY as_of, objectid) = 1
),
nodes AS (SELECT objectid, zone FROM node_listings QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY as_of DESC) = 1),
prices AS (SELECT zone, datetime, CAST(sum(rtlmp) AS DOUBLE) / count(rtlmp) AS price FROM latest JOIN nodes USING (objectid) WHERE rtlmp IS NOT NULL GROUP BY zone, datetime),
region_loads AS (
  SELECT zone, datetime, marketday, sum(rtload) AS load FROM loads JOIN versions USING (objectid)
  WHERE valid_from <= marketday AND (valid_to IS NULL OR valid_to > marketday)
  GROUP BY ALL
),
monthly AS (
  SELECT CAST(date_trunc('month', marketday) AS DATE) AS month, l.zone, sum(load) AS load,
    coalesce(sum(load) FILTER (price IS NOT NULL), 0) AS priced_load, sum(load * price) AS cost, avg(price) AS mean_price
  FROM region_loads l LEFT JOIN prices p ON p.zone = l.zone AND p.datetime = l.datetime
  GROUP BY ALL
)
SELECT month, zone, load, priced_load, cost, CASE WHEN priced_load > 0 THEN cost / priced_load END AS load_weighted_price, mean_price
FROM monthly
