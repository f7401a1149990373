SELECT DISTINCT objectid, objectname, zone FROM market_objects
WHERE as_of = (SELECT max(as_of) FROM market_objects) AND objecttype = 'load_zone'
