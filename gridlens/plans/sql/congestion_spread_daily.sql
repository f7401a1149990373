WITH latest AS (
  SELECT objectid, datetime, iso,
    arg_max_null(dalmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) AS dalmp,
    arg_max_null(rtlmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) AS rtlmp
  FROM node_prices WHERE iso = 'E' GROUP BY ALL
),
days AS (SELECT DISTINCT datetime, marketday FROM market_hours WHERE iso = 'ERCOT'),
priced AS (
  SELECT objectid, datetime, marketday, dalmp FROM latest JOIN days USING (datetime) WHERE dalmp IS NOT NULL
),
system AS (
  SELECT datetime, CAST(sum(dalmp) AS DOUBLE) / count(*) AS system_dalmp FROM priced GROUP BY datetime
)
SELECT objectid, marketday, count(*) AS hours,
  avg(CAST(dalmp AS DOUBLE) - system_dalmp) AS mean_spread,
  max(abs(CAST(dalmp AS DOUBLE) - system_dalmp)) AS max_abs_spread
FROM priced JOIN system USING (datetime)
GROUP BY objectid, marketday
