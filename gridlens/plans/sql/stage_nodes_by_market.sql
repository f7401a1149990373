SELECT objectid, objectname, objecttype, zone, iso FROM market_objects WHERE as_of = (SELECT max(as_of) FROM market_objects) AND iso = 'ERCOT'
