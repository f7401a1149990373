WITH hours AS (
  SELECT DISTINCT datetime FROM market_hours
  WHERE iso = 'ERCOT' AND datetime BETWEEN TIMESTAMP '2023-11-01 01:00:00' AND TIMESTAMP '2024-05-01 00:00:00'
),
expected AS (SELECT datetime, t.datatypeid FROM hours, (VALUES (16), (650)) t(datatypeid)),
labelled AS (
  SELECT DISTINCT date_trunc('hour', datetime + INTERVAL 3599 SECOND) AS datetime, datatypeid FROM gen_readings
  WHERE objectid = 10000712973 AND datatypeid IN (16, 650) AND value IS NOT NULL
)
SELECT e.datetime, CAST(e.datatypeid AS BIGINT) AS datatypeid FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM labelled l WHERE l.datetime = e.datetime AND l.datatypeid = e.datatypeid)
