SELECT objectid, datetime, dalmp, rtlmp, received_at,
  CASE WHEN dalmp IS NULL THEN 'null_price'
       WHEN datetime NOT IN (SELECT datetime FROM market_hours WHERE iso = 'ERCOT') THEN 'unknown_hour'
       ELSE 'unknown_node' END AS reason
FROM node_prices p
WHERE iso = 'E' AND (
  dalmp IS NULL
  OR datetime NOT IN (SELECT datetime FROM market_hours WHERE iso = 'ERCOT')
  OR objectid NOT IN (SELECT objectid FROM market_objects WHERE objecttype = 'price_node'))
