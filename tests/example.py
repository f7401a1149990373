"""A tiny market, small enough to work out every report by hand.

Two price nodes (1 and 2) and the system zone Z over four hours:

    hour  datetime          marketday   dalmp n1  dalmp n2  load  load fc  wind fc  solar fc
    H1    2024-01-01 23:00  2024-01-01  10        20        100   110      25       8
    H2    2024-01-02 00:00  2024-01-01  30        -         200   190      0        -
    H3    2024-01-02 01:00  2024-01-02  40        -         -     150      -        -
    H4    2024-01-02 02:00  2024-01-02  -         -         -     -        -        -

Wind readings 10 at 22:15:00, 30 at 23:00:00 and 50 at 23:00:01; solar 10 at 22:30:00.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from gridlens.config import DEFAULT
from gridlens.schemas import FEED_DDL
from gridlens.sources.feeds import Feeds

Z = DEFAULT.zone_objectid
H1 = dt.datetime(2024, 1, 1, 23)
H2 = dt.datetime(2024, 1, 2, 0)
H3 = dt.datetime(2024, 1, 2, 1)
H4 = dt.datetime(2024, 1, 2, 2)
D1 = dt.date(2024, 1, 1)
D2 = dt.date(2024, 1, 2)


def d(x) -> Decimal:
    return Decimal(str(x))


def rows() -> dict[str, list[tuple]]:
    received = dt.datetime(2024, 1, 3)
    return {
        "market_hours": [
            (H1, D1, True, False, False, True, "ERCOT"),
            (H2, D1, False, True, False, False, "ERCOT"),
            (H3, D2, False, True, False, False, "ERCOT"),
            (H4, D2, False, True, False, False, "ERCOT"),
        ],
        "market_objects": [
            (1, "N1", "price_node", "X", "ERCOT", D1),
            (2, "N2", "price_node", "X", "ERCOT", D1),
            (Z, "SYSTEM", "load_zone", "SYSTEM", "ERCOT", D1),
        ],
        "node_prices": [
            (1, H1, d(10), d(5), "E", received),
            (2, H1, d(20), d(5), "E", received),
            (1, H2, d(30), d(5), "E", received),
            (1, H3, d(40), d(5), "E", received),
        ],
        "zone_loads": [(Z, H1, d(100)), (Z, H2, d(200))],
        "series_forecasts": [
            (Z, 19060, H1, d(110), H1 - dt.timedelta(hours=20)),
            (Z, 9285, H1, d(25), H1 - dt.timedelta(hours=20)),
            (Z, 662, H1, d(8), H1 - dt.timedelta(hours=20)),
            (Z, 19060, H2, d(190), H2 - dt.timedelta(hours=20)),
            (Z, 9285, H2, d(0), H2 - dt.timedelta(hours=20)),
            (Z, 19060, H3, d(150), H3 - dt.timedelta(hours=20)),
        ],
        "gen_readings": [
            (Z, 16, dt.datetime(2024, 1, 1, 22, 15), d(10), received),
            (Z, 16, dt.datetime(2024, 1, 1, 23, 0), d(30), received),
            (Z, 16, dt.datetime(2024, 1, 1, 23, 0, 1), d(50), received),
            (Z, 650, dt.datetime(2024, 1, 1, 22, 30), d(10), received),
        ],
        "series_catalog": [],
    }


def feeds(spark: SparkSession, data: dict[str, list[tuple]] | None = None) -> Feeds:
    data = data or rows()
    frames = {name: spark.createDataFrame(data.get(name, []), FEED_DDL[name]) for name in FEED_DDL}
    return Feeds.from_frames(spark, frames)
