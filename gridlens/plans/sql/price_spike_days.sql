WITH latest AS (
  SELECT objectid, datetime,
    arg_max_null(dalmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) AS dalmp,
    arg_max_null(rtlmp, (received_at, coalesce(dalmp, -1e30), coalesce(rtlmp, -1e30))) AS rtlmp
  FROM node_prices WHERE iso = 'E' GROUP BY objectid, datetime
),
days AS (SELECT datetime, min(marketday) AS marketday FROM market_hours WHERE iso = 'ERCOT' GROUP BY datetime),
prices AS (SELECT objectid, marketday, rtlmp FROM latest JOIN days USING (datetime) WHERE rtlmp IS NOT NULL),
history AS (
  SELECT d.objectid, d.marketday, list_sort(list(p.rtlmp)) AS past
  FROM (SELECT DISTINCT objectid, marketday FROM prices) d
  JOIN prices p ON p.objectid = d.objectid AND p.marketday BETWEEN d.marketday - 30 AND d.marketday - 1
  GROUP BY d.objectid, d.marketday
),
medians AS (
  SELECT objectid, marketday, past[(len(past) + 1) // 2] + past[len(past) // 2 + 1] AS twice_median FROM history
),
spikes AS (
  SELECT objectid, marketday, rtlmp FROM prices JOIN medians USING (objectid, marketday)
  WHERE twice_median > 0 AND 2 * rtlmp > 5 * twice_median
)
SELECT marketday, count(DISTINCT objectid) AS nodes, count(*) AS spikes, max(rtlmp) AS max_rtlmp,
  arg_min(objectid, (-rtlmp, objectid)) AS max_objectid
FROM spikes GROUP BY marketday
