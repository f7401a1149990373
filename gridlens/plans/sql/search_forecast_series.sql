SELECT datatypeid, seriesname, description FROM series_catalog WHERE lower(seriesname) LIKE '%forecast%'
