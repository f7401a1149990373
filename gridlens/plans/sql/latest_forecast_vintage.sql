WITH fc AS (
  SELECT objectid, datatypeid, datetime, value, publishdate FROM series_forecasts
  WHERE objectid = 10000712973 AND datatypeid IN (19060, 9285, 662)
)
SELECT * FROM fc f WHERE publishdate IS NOT DISTINCT FROM (
  SELECT max(publishdate) FROM fc g
  WHERE g.objectid = f.objectid AND g.datatypeid = f.datatypeid AND g.datetime = f.datetime)
