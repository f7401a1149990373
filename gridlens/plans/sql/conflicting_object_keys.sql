SELECT as_of, objectid, count(*) AS variants, sum(n) AS rows FROM (
  SELECT as_of, objectid, objectname, objecttype, zone, iso, count(*) AS n FROM market_objects GROUP BY ALL
) GROUP BY as_of, objectid HAVING count(*) > 1
