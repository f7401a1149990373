SELECT objectid, datetime, dalmp, rtlmp, iso FROM node_prices WHERE iso = 'E'
