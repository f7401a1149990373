SELECT objectid, datatypeid, datetime, value, publishdate FROM series_forecasts
WHERE objectid = 10000712973 AND datatypeid IN (19060, 9285, 662)
