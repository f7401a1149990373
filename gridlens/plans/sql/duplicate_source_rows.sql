SELECT objectid, datetime, iso, sum(n) AS rows, count(*) AS distinct_rows FROM (
  SELECT objectid, datetime, dalmp, rtlmp, iso, received_at, count(*) AS n FROM node_prices GROUP BY ALL
) GROUP BY objectid, datetime, iso HAVING sum(n) > 1
