"""Congestion spread and net-load ramps on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from gridlens.operators.market import congestion_spread_daily, net_load_ramp_daily
from gridlens.schemas import FEED_DDL

DAY = dt.date(2024, 1, 5)


def hour(h: int) -> dt.datetime:
    return dt.datetime(2024, 1, 5, 0) + dt.timedelta(hours=h)


def calendar(spark, hours):
    rows = [(hour(h), DAY, True, False, False, True, "ERCOT") for h in hours]
    # A calendar row of another market must not add a market day.
    rows.append((hour(1), dt.date(2024, 1, 4), True, False, False, True, "OTHER"))
    return spark.createDataFrame(rows, FEED_DDL["market_hours"])


def prices(spark, rows):
    received = dt.datetime(2024, 1, 6)
    full = [(o, hour(h), None if d is None else Decimal(d), None, iso, received) for o, h, d, iso in rows]
    return spark.createDataFrame(full, FEED_DDL["node_prices"])


def test_congestion_spread_against_hourly_system_mean(spark):
    p = prices(spark, [
        (1, 1, "10", "E"), (2, 1, "30", "E"),           # hour 1: system mean 20
        (1, 2, "40", "E"), (2, 2, None, "E"),            # hour 2: node 2 unpriced, mean 40
        (3, 2, "1000", "X"),                             # another market is ignored
        (1, 9, "50", "E"),                               # an hour outside the calendar is ignored
    ])
    out = {r["objectid"]: r for r in congestion_spread_daily(p, calendar(spark, [1, 2])).collect()}
    assert set(out) == {1, 2}
    assert out[1]["hours"] == 2 and out[1]["mean_spread"] == pytest.approx(-5.0)
    assert out[1]["max_abs_spread"] == pytest.approx(10.0)
    assert out[2]["hours"] == 1 and out[2]["mean_spread"] == pytest.approx(10.0)
    assert all(r["marketday"] == DAY for r in out.values())


def test_net_load_ramps_skip_gaps_and_nulls(spark):
    net = spark.createDataFrame(
        [(hour(1), 100.0), (hour(2), 130.0), (hour(3), 90.0), (hour(4), None), (hour(5), 95.0), (hour(7), 50.0)],
        "datetime timestamp_ntz, net_load_rt double",
    )
    out = net_load_ramp_daily(net, calendar(spark, range(1, 8))).collect()
    assert len(out) == 1
    row = out[0]
    # Only 1->2 (+30) and 2->3 (-40) pair up: hour 4 is null and hour 6 is missing.
    assert (row["marketday"], row["ramp_hours"], row["max_ramp_up"], row["max_ramp_down"]) == (DAY, 2, 30.0, -40.0)


def test_net_load_ramps_of_empty_input(spark):
    net = spark.createDataFrame([], "datetime timestamp_ntz, net_load_rt double")
    assert net_load_ramp_daily(net, calendar(spark, [1, 2])).count() == 0
