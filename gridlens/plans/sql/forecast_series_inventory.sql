SELECT DISTINCT datatypeid, objectid FROM series_forecasts
