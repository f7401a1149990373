WITH days AS (SELECT datetime, min(marketday) AS marketday FROM market_hours WHERE iso = 'ERCOT' GROUP BY datetime),
rows AS (
  SELECT objectid, datetime, marketday, dalmp, rtlmp, received_at,
    received_at < marketday + INTERVAL 48 HOUR AS in_time
  FROM node_prices JOIN days USING (datetime) WHERE iso = 'E'
),
versions AS (
  SELECT objectid, datetime, marketday, bool_or(in_time) AS published,
    arg_max_null(dalmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) FILTER (in_time) AS old_dalmp,
    arg_max_null(rtlmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) FILTER (in_time) AS old_rtlmp,
    arg_max_null(dalmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) AS dalmp,
    arg_max_null(rtlmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) AS rtlmp
  FROM rows GROUP BY ALL
)
SELECT marketday, count(*) AS prices, count(*) FILTER (NOT published) AS late_prices,
  count(*) FILTER (published AND (old_dalmp IS DISTINCT FROM dalmp OR old_rtlmp IS DISTINCT FROM rtlmp)) AS corrected_prices,
  CAST(sum(old_dalmp) AS DOUBLE) / count(old_dalmp) AS published_dalmp, CAST(sum(dalmp) AS DOUBLE) / count(dalmp) AS current_dalmp,
  CAST(sum(old_rtlmp) AS DOUBLE) / count(old_rtlmp) AS published_rtlmp, CAST(sum(rtlmp) AS DOUBLE) / count(rtlmp) AS current_rtlmp
FROM versions GROUP BY marketday
