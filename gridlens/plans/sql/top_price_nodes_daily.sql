WITH latest AS (
  SELECT objectid, datetime, iso,
    arg_max_null(dalmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) AS dalmp,
    arg_max_null(rtlmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) AS rtlmp
  FROM node_prices WHERE iso = 'E' GROUP BY ALL
),
days AS (SELECT DISTINCT datetime, marketday FROM market_hours WHERE iso = 'ERCOT'),
means AS (
  SELECT marketday, objectid, CAST(sum(rtlmp) AS DOUBLE) / count(rtlmp) AS mean_rtlmp
  FROM latest JOIN days USING (datetime) GROUP BY marketday, objectid HAVING count(rtlmp) > 0
)
SELECT marketday, CAST(rank AS INTEGER) AS rank, objectid, mean_rtlmp FROM (
  SELECT *, row_number() OVER (PARTITION BY marketday ORDER BY mean_rtlmp DESC, objectid) AS rank FROM means
) WHERE rank <= 5
