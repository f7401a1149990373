SELECT 'market_hours' AS table_name, 'datetime' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE datetime IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_hours)) AS repeated_rows
FROM market_hours
UNION ALL
SELECT 'market_hours' AS table_name, 'marketday' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE marketday IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_hours)) AS repeated_rows
FROM market_hours
UNION ALL
SELECT 'market_hours' AS table_name, 'onpeak' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE onpeak IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_hours)) AS repeated_rows
FROM market_hours
UNION ALL
SELECT 'market_hours' AS table_name, 'offpeak' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE offpeak IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_hours)) AS repeated_rows
FROM market_hours
UNION ALL
SELECT 'market_hours' AS table_name, 'wepeak' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE wepeak IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_hours)) AS repeated_rows
FROM market_hours
UNION ALL
SELECT 'market_hours' AS table_name, 'wdpeak' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE wdpeak IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_hours)) AS repeated_rows
FROM market_hours
UNION ALL
SELECT 'market_hours' AS table_name, 'iso' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE iso IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_hours)) AS repeated_rows
FROM market_hours
UNION ALL
SELECT 'series_catalog' AS table_name, 'datatypeid' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE datatypeid IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM series_catalog)) AS repeated_rows
FROM series_catalog
UNION ALL
SELECT 'series_catalog' AS table_name, 'datatype_name' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE datatype_name IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM series_catalog)) AS repeated_rows
FROM series_catalog
UNION ALL
SELECT 'series_catalog' AS table_name, 'seriesname' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE seriesname IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM series_catalog)) AS repeated_rows
FROM series_catalog
UNION ALL
SELECT 'series_catalog' AS table_name, 'description' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE description IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM series_catalog)) AS repeated_rows
FROM series_catalog
UNION ALL
SELECT 'market_objects' AS table_name, 'objectid' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE objectid IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_objects)) AS repeated_rows
FROM market_objects
UNION ALL
SELECT 'market_objects' AS table_name, 'objectname' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE objectname IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_objects)) AS repeated_rows
FROM market_objects
UNION ALL
SELECT 'market_objects' AS table_name, 'objecttype' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE objecttype IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_objects)) AS repeated_rows
FROM market_objects
UNION ALL
SELECT 'market_objects' AS table_name, 'zone' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE zone IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_objects)) AS repeated_rows
FROM market_objects
UNION ALL
SELECT 'market_objects' AS table_name, 'iso' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE iso IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_objects)) AS repeated_rows
FROM market_objects
UNION ALL
SELECT 'market_objects' AS table_name, 'as_of' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE as_of IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_objects)) AS repeated_rows
FROM market_objects
UNION ALL
SELECT 'node_prices' AS table_name, 'objectid' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE objectid IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM node_prices)) AS repeated_rows
FROM node_prices
UNION ALL
SELECT 'node_prices' AS table_name, 'datetime' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE datetime IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM node_prices)) AS repeated_rows
FROM node_prices
UNION ALL
SELECT 'node_prices' AS table_name, 'dalmp' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE dalmp IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM node_prices)) AS repeated_rows
FROM node_prices
UNION ALL
SELECT 'node_prices' AS table_name, 'rtlmp' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE rtlmp IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM node_prices)) AS repeated_rows
FROM node_prices
UNION ALL
SELECT 'node_prices' AS table_name, 'iso' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE iso IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM node_prices)) AS repeated_rows
FROM node_prices
UNION ALL
SELECT 'node_prices' AS table_name, 'received_at' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE received_at IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM node_prices)) AS repeated_rows
FROM node_prices
UNION ALL
SELECT 'zone_loads' AS table_name, 'objectid' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE objectid IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM zone_loads)) AS repeated_rows
FROM zone_loads
UNION ALL
SELECT 'zone_loads' AS table_name, 'datetime' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE datetime IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM zone_loads)) AS repeated_rows
FROM zone_loads
UNION ALL
SELECT 'zone_loads' AS table_name, 'rtload' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE rtload IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM zone_loads)) AS repeated_rows
FROM zone_loads
UNION ALL
SELECT 'series_forecasts' AS table_name, 'objectid' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE objectid IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM series_forecasts)) AS repeated_rows
FROM series_forecasts
UNION ALL
SELECT 'series_forecasts' AS table_name, 'datatypeid' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE datatypeid IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM series_forecasts)) AS repeated_rows
FROM series_forecasts
UNION ALL
SELECT 'series_forecasts' AS table_name, 'datetime' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE datetime IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM series_forecasts)) AS repeated_rows
FROM series_forecasts
UNION ALL
SELECT 'series_forecasts' AS table_name, 'value' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM series_forecasts)) AS repeated_rows
FROM series_forecasts
UNION ALL
SELECT 'series_forecasts' AS table_name, 'publishdate' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE publishdate IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM series_forecasts)) AS repeated_rows
FROM series_forecasts
UNION ALL
SELECT 'gen_readings' AS table_name, 'objectid' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE objectid IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gen_readings)) AS repeated_rows
FROM gen_readings
UNION ALL
SELECT 'gen_readings' AS table_name, 'datatypeid' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE datatypeid IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gen_readings)) AS repeated_rows
FROM gen_readings
UNION ALL
SELECT 'gen_readings' AS table_name, 'datetime' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE datetime IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gen_readings)) AS repeated_rows
FROM gen_readings
UNION ALL
SELECT 'gen_readings' AS table_name, 'value' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gen_readings)) AS repeated_rows
FROM gen_readings
UNION ALL
SELECT 'gen_readings' AS table_name, 'received_at' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE received_at IS NULL) AS nulls,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gen_readings)) AS repeated_rows
FROM gen_readings
