SELECT datetime, marketday, onpeak, offpeak, wepeak, wdpeak FROM market_hours WHERE iso = 'ERCOT'
