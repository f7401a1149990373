WITH latest AS (
  SELECT objectid, datetime, iso,
    arg_max_null(dalmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) AS dalmp,
    arg_max_null(rtlmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) AS rtlmp
  FROM node_prices WHERE iso = 'E' GROUP BY ALL
),
periods AS (
  SELECT DISTINCT datetime, marketday, CASE WHEN onpeak THEN 'onpeak' ELSE 'offpeak' END AS period
  FROM market_hours WHERE iso = 'ERCOT'
)
SELECT marketday, period, CAST(sum(dalmp) AS DOUBLE) / nullif(count(dalmp), 0) AS mean_dalmp,
  CAST(sum(rtlmp) AS DOUBLE) / nullif(count(rtlmp), 0) AS mean_rtlmp, count(*) AS prices
FROM latest JOIN periods USING (datetime) GROUP BY marketday, period
