WITH latest AS (
  SELECT objectid, datetime, iso,
    arg_max_null(dalmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) AS dalmp,
    arg_max_null(rtlmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) AS rtlmp
  FROM node_prices WHERE iso = 'E' GROUP BY ALL
),
days AS (SELECT DISTINCT datetime, marketday FROM market_hours WHERE iso = 'ERCOT')
SELECT objectid, marketday, count(*) AS hours, CAST(sum(dalmp - rtlmp) AS DOUBLE) / count(*) AS mean_spread,
  CAST(max(abs(dalmp - rtlmp)) AS DOUBLE) AS max_abs_spread
FROM latest JOIN days USING (datetime)
WHERE dalmp IS NOT NULL AND rtlmp IS NOT NULL
GROUP BY objectid, marketday
