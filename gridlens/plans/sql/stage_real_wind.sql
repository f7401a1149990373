SELECT objectid, date_trunc('hour', datetime + INTERVAL 3599 SECOND) AS datetime, avg(value) AS wind_gen
FROM gen_readings WHERE objectid = 10000712973 AND datatypeid = 16
GROUP BY 1, 2
