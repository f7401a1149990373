SELECT DISTINCT datatypeid, datatype_name FROM series_catalog
WHERE lower(datatype_name) LIKE '%load%' OR lower(datatype_name) LIKE '%wind%' OR lower(datatype_name) LIKE '%solar%'
