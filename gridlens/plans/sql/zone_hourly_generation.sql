WITH members AS (
  SELECT DISTINCT as_of, objectid, objectname, zone FROM market_objects WHERE objecttype = 'resource'
),
clean AS (
  SELECT * FROM members
  WHERE (as_of, objectid) IN (SELECT (as_of, objectid) FROM members GROUP BY as_of, objectid HAVING count(*) = 1)
),
res AS (SELECT objectid, arg_max_null(zone, as_of) AS zone FROM clean GROUP BY objectid),
means AS (
  SELECT objectid, datatypeid, date_trunc('hour', datetime + INTERVAL 3599 SECOND) AS datetime, avg(value) AS m
  FROM gen_readings WHERE datatypeid IN (16, 650) GROUP BY 1, 2, 3
)
SELECT zone, datatypeid, datetime, CAST(sum(m) AS DOUBLE) AS output, count(*) AS resources
FROM means JOIN res USING (objectid)
WHERE m IS NOT NULL
GROUP BY zone, datatypeid, datetime
