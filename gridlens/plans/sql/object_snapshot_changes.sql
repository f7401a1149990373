WITH listed AS (
  SELECT DISTINCT as_of, objectid, objectname, objecttype, zone, iso FROM market_objects
),
keyed AS (
  SELECT *, count(*) OVER (PARTITION BY as_of, objectid) AS variants FROM listed
),
dates AS (SELECT as_of AS prev, lead(as_of) OVER (ORDER BY as_of) AS as_of FROM (SELECT DISTINCT as_of FROM market_objects)),
pairs AS (SELECT * FROM dates WHERE as_of IS NOT NULL),
o AS (SELECT p.as_of, k.* EXCLUDE (as_of) FROM keyed k JOIN pairs p ON k.as_of = p.prev),
n AS (SELECT k.* FROM keyed k JOIN pairs p ON k.as_of = p.as_of),
j AS (
  SELECT coalesce(o.as_of, n.as_of) AS as_of, coalesce(o.objectid, n.objectid) AS objectid,
    o.variants AS ov, n.variants AS nv,
    o.objectname AS old_name, n.objectname AS new_name, o.zone AS old_zone, n.zone AS new_zone,
    o.objecttype AS old_type, n.objecttype AS new_type, o.iso AS old_iso, n.iso AS new_iso
  FROM o FULL OUTER JOIN n ON o.as_of = n.as_of AND o.objectid = n.objectid
)
SELECT as_of, objectid,
  CASE WHEN ov IS NULL THEN 'added' WHEN nv IS NULL THEN 'removed' ELSE 'changed' END AS change,
  old_name, new_name, old_zone, new_zone
FROM j
WHERE coalesce(ov, 1) = 1 AND coalesce(nv, 1) = 1
  AND (ov IS NULL OR nv IS NULL OR old_name IS DISTINCT FROM new_name OR old_zone IS DISTINCT FROM new_zone
       OR old_type IS DISTINCT FROM new_type OR old_iso IS DISTINCT FROM new_iso)
