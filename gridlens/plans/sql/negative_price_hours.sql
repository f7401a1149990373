WITH latest AS (
  SELECT objectid, datetime, iso,
    arg_max_null(dalmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) AS dalmp,
    arg_max_null(rtlmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) AS rtlmp
  FROM node_prices WHERE iso = 'E' GROUP BY ALL
),
pn_members AS (SELECT DISTINCT as_of, objectid, objectname, zone FROM market_objects WHERE objecttype = 'price_node'),
pn_clean AS (
  SELECT * FROM pn_members
  WHERE (as_of, objectid) IN (SELECT (as_of, objectid) FROM pn_members GROUP BY as_of, objectid HAVING count(*) = 1)
),
node_zone AS (SELECT objectid, arg_max_null(zone, as_of) AS zone FROM pn_clean GROUP BY objectid)
SELECT zone, CAST(date_trunc('month', datetime) AS DATE) AS month, count(*) AS node_hours,
  count(*) FILTER (WHERE rtlmp < 0) AS negative_hours,
  CAST(count(*) FILTER (WHERE rtlmp < 0) AS DOUBLE) / count(*) AS share_negative
FROM latest JOIN node_zone USING (objectid)
WHERE rtlmp IS NOT NULL
GROUP BY 1, 2
