"""Spikes, storage spreads, regions, forecasts and the stored-schema report on small rows made up here."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridlens.config import DEFAULT
from gridlens.operators import quality, regions, trading
from gridlens.schemas import FEED_DDL

START = dt.date(2024, 1, 1)
Z = DEFAULT.zone_objectid


def at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)


def date(day: int) -> dt.date:
    return START + dt.timedelta(days=day)


def calendar(spark, days, hours=24):
    rows = [(at(d, h), date(d), True, False, False, True, "ERCOT") for d in range(days) for h in range(1, hours + 1)]
    # The calendar lists one hour under two days; the earlier one counts.
    rows.append((at(0, 1), date(5), True, False, False, True, "ERCOT"))
    return spark.createDataFrame(rows, FEED_DDL["market_hours"])


def prices(spark, rows, received=at(400, 0)):
    """Prices from (node, day, hour, day-ahead price, real-time price)."""
    full = [(n, at(d, h), None if a is None else Decimal(str(a)), None if r is None else Decimal(str(r)), "E", received)
            for n, d, h, a, r in rows]
    return spark.createDataFrame(full, FEED_DDL["node_prices"])


def test_spikes_equal_plain_medians(spark):
    rng = random.Random(1)
    rows = [(node, day, hour, 1, rng.choice([None, -5, 1, 2, 3, 4, 10, 11, 60]))
            for node in (1, 2, 3) for day in range(70) for hour in (1, 2, 3)
            if rng.random() < 0.8 and not (node == 2 and 10 <= day < 45)]  # node 2 pauses for longer than the history
    known = [(n, d, r) for n, d, _, _, r in rows if r is not None]
    expected = {}
    for node, day, price in known:
        past = [r for n, d, r in known if n == node and day - 30 <= d < day]
        if past and (middle := statistics.median(past)) > 0 and price > 5 * middle:
            expected.setdefault(date(day), []).append((price, -node))
    found = trading.price_spike_days(prices(spark, rows), calendar(spark, 70, 3)).collect()
    assert {r["marketday"]: (r["nodes"], r["spikes"], r["max_rtlmp"], r["max_objectid"]) for r in found} == {
        day: (len({n for _, n in spikes}), len(spikes), max(spikes)[0], -max(spikes)[1]) for day, spikes in expected.items()
    }
    assert expected


def test_spikes_sort_each_history_once(spark):
    found = trading.price_spike_days(prices(spark, [(1, 0, 1, 1, 2)]), calendar(spark, 2, 1))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("sort_array(") == 1


def test_arbitrage_equals_the_best_of_all_pairs(spark):
    rng = random.Random(2)
    rows = [(node, day, hour, rng.choice([None, -2, 0, 1, 1, 5]), 1) for node in (1, 2) for day in range(40) for hour in range(1, 6)]
    rows += [(3, 0, 1, 7, 1), (4, 0, 1, 9, 1), (4, 0, 2, 4, 1)]  # a single price, and prices that only fall
    by_day: dict = {}
    for node, day, hour, price, _ in rows:
        if price is not None:
            by_day.setdefault((node, date(day)), []).append((at(day, hour), price))
    expected = {}
    for key, hours in by_day.items():
        pairs = [(b - s, buy, sell) for (buy, b), (sell, s) in itertools.combinations(sorted(hours), 2)]
        if pairs:
            loss, buy, sell = min(pairs)
            expected[key] = (buy, sell, -loss)
    found = trading.storage_arbitrage_daily(prices(spark, rows), calendar(spark, 40, 5)).collect()
    assert {(r["objectid"], r["marketday"]): (r["buy_hour"], r["sell_hour"], r["spread"]) for r in found} == expected
    assert expected[4, date(0)][2] == -5


def clean_loads(spark, rows):
    return spark.createDataFrame([(o, at(d, h), v) for o, d, h, v in rows], "objectid long, datetime timestamp_ntz, rtload double")


HISTORY = "objectid long, zone string, valid_from date, valid_to date"


def test_later_snapshots_change_no_earlier_region(spark):
    loads = clean_loads(spark, [(o, d, h, 10.0 * o) for o in (1, 2) for d in range(6) for h in (1, 2)] + [(1, 2, 3, None), (9, 1, 1, 5.0)])
    before = [(1, "NORTH", date(1), None), (2, None, date(0), None)]
    after = [(1, "NORTH", date(1), date(4)), (1, "SOUTH", date(4), None), (2, None, date(0), None)]
    first, second = (
        {(r["marketday"], r["zone"]): (r["load"], r["load_zones"])
         for r in regions.regional_load_history(loads, calendar(spark, 6), spark.createDataFrame(h, HISTORY)).collect()}
        for h in (before, after)
    )
    assert {k: v for k, v in first.items() if k[0] < date(4)} == {k: v for k, v in second.items() if k[0] < date(4)}
    assert second[date(3), "NORTH"] == (20.0, 1) and second[date(4), "SOUTH"] == (20.0, 1)
    # Zone 1 has no version on the first day, zone 9 none at all; no region is a group of its own.
    assert (date(0), "NORTH") not in first and first[date(0), None] == (40.0, 1)


def test_regional_cost_counts_unpriced_hours_as_load_only(spark):
    loads = clean_loads(spark, [(1, 0, 1, 100.0), (1, 0, 2, 300.0), (1, 0, 3, 50.0)])
    history = spark.createDataFrame([(1, "NORTH", date(0), None)], HISTORY)
    nodes = spark.createDataFrame([(11, "NORTH"), (12, "NORTH"), (13, "SOUTH")], "objectid long, zone string")
    known = prices(spark, [(11, 0, 1, 1, 10), (12, 0, 1, 1, 30), (11, 0, 2, 1, 40), (13, 0, 3, 1, 99), (11, 0, 3, 1, None)])
    row = regions.regional_load_cost(loads, calendar(spark, 1), history, known, nodes).first()
    assert row[2:] == (450.0, 400.0, 14000.0, 35.0, 30.0)


def test_restatements_compare_published_and_current_prices(spark):
    first = prices(spark, [(1, 0, 1, 10, 10), (1, 0, 2, None, 10), (2, 0, 1, 20, 20)], received=at(0, 5))
    later = prices(spark, [(1, 0, 2, 30, 10), (2, 0, 2, 40, 40)], received=at(2, 0))
    row = trading.price_restatements(first.union(later), calendar(spark, 1)).first()
    assert tuple(row) == (date(0), 4, 1, 1, 15.0, 25.0, pytest.approx(40 / 3), 20.0)
    patient = trading.price_restatements(first.union(later), calendar(spark, 1), delay_hours=25).first()
    assert (patient["late_prices"], patient["corrected_prices"]) == (0, 0)


def test_column_report_counts_planted_faults(spark):
    fact = spark.createDataFrame([(1, 1, 5), (2, 9, None), (2, None, 5), (None, 1, 5)], "id long, datetime_id long, value int")
    known = spark.createDataFrame([(1,), (1,)], "id long")
    found = {r["column_name"]: tuple(r)[2:] for r in quality.column_report(fact, "fact", {"datetime_id": known}).collect()}
    assert found == {"id": ("bigint", 4, 1, 1, None), "datetime_id": ("bigint", 4, 1, None, 2), "value": ("int", 4, 1, None, None)}
    empty = quality.column_report(fact.where(F.lit(False)), "fact", {"datetime_id": known}).collect()
    assert {(r["rows"], r["repeats"], r["unresolved"]) for r in empty} == {(0, 0, None), (0, None, 0), (0, None, None)}
