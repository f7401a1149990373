WITH latest AS (
  SELECT objectid, datetime,
    arg_max_null(dalmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) AS dalmp,
    arg_max_null(rtlmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) AS rtlmp
  FROM node_prices WHERE iso = 'E' GROUP BY objectid, datetime
),
days AS (SELECT datetime, min(marketday) AS marketday FROM market_hours WHERE iso = 'ERCOT' GROUP BY datetime),
prices AS (SELECT objectid, marketday, datetime, dalmp FROM latest JOIN days USING (datetime) WHERE dalmp IS NOT NULL),
pairs AS (
  SELECT objectid, marketday, b.datetime AS buy_hour, s.datetime AS sell_hour, s.dalmp - b.dalmp AS spread
  FROM prices b JOIN prices s USING (objectid, marketday) WHERE b.datetime < s.datetime
)
SELECT objectid, marketday, buy_hour, sell_hour, spread FROM pairs
QUALIFY row_number() OVER (PARTITION BY objectid, marketday ORDER BY spread DESC, buy_hour, sell_hour) = 1
