SELECT objectid, datetime, rtload AS load_gen FROM zone_loads WHERE objectid = 10000712973
