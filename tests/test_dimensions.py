"""Slowly changing dimensions: worked snapshots, merge laws and a brute-force replay."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridlens.operators import dimensions as dims
from gridlens.schemas import FEED_DDL
from gridlens.sources.feeds import read_feed

S1, S2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def objects(spark, rows):
    return spark.createDataFrame(rows, FEED_DDL["market_objects"])


def two_snapshots(spark, objecttype):
    # Snapshot cells are (name, zone); 40 leaves and 50 arrives in the second one.
    s1 = {10: ("A", "X"), 20: ("B", "X"), 30: ("C", "X"), 40: ("D", "X")}
    s2 = {10: ("A", "X"), 20: ("B2", "X"), 30: ("C", None), 50: ("E", "X")}
    rows = [(k, n, objecttype, z, "ERCOT", S1) for k, (n, z) in s1.items()]
    rows += [(k, n, objecttype, z, "ERCOT", S2) for k, (n, z) in s2.items()]
    return objects(spark, rows)


def test_type1_two_snapshots(spark):
    out = {r["objectid"]: r for r in dims.replay_scd1(two_snapshots(spark, "price_node")).collect()}
    assert {out[k]["id"] for k in (10, 20, 30, 40)} == {1, 2, 3, 4} and out[50]["id"] == 5
    assert (out[20]["objectname"], out[30]["zone"], out[40]["objectname"]) == ("B2", None, "D")


def test_type2_two_snapshots(spark):
    out = dims.replay_scd2(two_snapshots(spark, "load_zone")).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r["objectid"], []).append(r)
    assert len(by_key[10]) == 1 and by_key[10][0]["is_current"]
    old, new = sorted(by_key[20], key=lambda r: r["valid_from"])
    assert (old["valid_to"], old["is_current"], new["valid_from"], new["is_current"]) == (S2, False, S2, True)
    # A change to NULL alone does not close a version by default.
    assert len(by_key[30]) == 1 and by_key[30][0]["zone"] == "X"
    assert by_key[40][0]["is_current"] and by_key[50][0]["valid_from"] == S2
    assert {old["id"], by_key[10][0]["id"], by_key[30][0]["id"], by_key[40][0]["id"]} == {1, 2, 3, 4}
    assert {new["id"], by_key[50][0]["id"]} == {5, 6}


def test_type2_null_safe_closes_on_null(spark):
    out = dims.replay_scd2(two_snapshots(spark, "load_zone"), null_safe=True).collect()
    versions = sorted([r for r in out if r["objectid"] == 30], key=lambda r: r["valid_from"])
    assert [(r["zone"], r["is_current"]) for r in versions] == [("X", False), (None, True)]


def test_reapplying_a_snapshot_changes_nothing(spark):
    objs = two_snapshots(spark, "load_zone")
    full = dims.replay_scd2(objs).cache()
    source, _ = dims.newest_clean_members(objs, "load_zone")
    again = dims.scd2_open(dims.scd2_close(full, source, S2), source, S2)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)


def test_empty_target_gives_current_rows_only(spark):
    objs = two_snapshots(spark, "load_zone").where(F.col("as_of") == S2)
    out = dims.replay_scd2(objs).collect()
    assert len(out) == 4 and all(r["is_current"] and r["valid_to"] is None for r in out)


def test_ambiguous_key_is_skipped_for_its_snapshot(spark):
    rows = [(1, "N1", "price_node", "X", "ERCOT", S1), (1, "N1 ", "price_node", "X", "ERCOT", S2),
            (1, "N1b", "price_node", "X", "ERCOT", S2)]
    objs = objects(spark, rows)
    assert [(r["objectname"]) for r in dims.replay_scd1(objs).collect()] == ["N1"]
    amb = dims.ambiguous_keys(objs, "price_node").collect()
    assert [(r["as_of"], r["objectid"], r["variants"]) for r in amb] == [(S2, 1, 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_merge_equals_replay(spark, data_dir, folder):
    objs = read_feed(spark, f"{data_dir}/{folder}", "market_objects")
    newest = objs.agg(F.max("as_of")).first()[0]
    prev = dims.before_newest(objs)
    source, _ = dims.newest_clean_members(objs, "price_node")
    merged = dims.scd1_merge(dims.replay_scd1(prev, "price_node").cache(), source)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, dims.replay_scd1(objs).collect()), key=repr)
    for null_safe in (False, True):
        target = dims.replay_scd2(prev, "load_zone", null_safe).cache()
        zsource, _ = dims.newest_clean_members(objs, "load_zone")
        step = dims.scd2_open(dims.scd2_close(target, zsource, newest, null_safe).cache(), zsource, newest)
        full = dims.replay_scd2(objs, "load_zone", null_safe)
        assert sorted(map(tuple, step.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)


def brute_force_history(rows, null_safe):
    """Apply close-then-open snapshot by snapshot over plain Python rows."""

    def differ(a, b):
        if null_safe:
            return (a is None) != (b is None) or (a is not None and b is not None and a != b)
        return a is not None and b is not None and a != b

    snaps = {}
    for as_of, key, name, zone in rows:
        snaps.setdefault(as_of, {}).setdefault(key, set()).add((name, zone))
    versions = []
    for as_of in sorted(snaps):
        listing = {k: next(iter(v)) for k, v in snaps[as_of].items() if len(v) == 1}
        for v in versions:
            if v["is_current"] and v["objectid"] in listing:
                name, zone = listing[v["objectid"]]
                if differ(v["objectname"], name) or differ(v["zone"], zone):
                    v["valid_to"], v["is_current"] = as_of, False
        current = {v["objectid"] for v in versions if v["is_current"]}
        for key, (name, zone) in listing.items():
            if key not in current:
                versions.append({"objectid": key, "objectname": name, "zone": zone, "valid_from": as_of,
                                 "valid_to": None, "is_current": True})
    return sorted(((v["objectid"], v["objectname"], v["zone"], v["valid_from"], v["valid_to"], v["is_current"])
                   for v in versions), key=repr)


@pytest.mark.parametrize("null_safe", [False, True])
def test_type2_replay_matches_brute_force(spark, data_dir, null_safe):
    objs = read_feed(spark, f"{data_dir}/odd", "market_objects")
    for objecttype in ("load_zone", "price_node", "resource"):
        rows = [tuple(r) for r in objs.where(F.col("objecttype") == objecttype)
                .select("as_of", "objectid", "objectname", "zone").collect()]
        got = dims.replay_scd2(objs, objecttype, null_safe).collect()
        assert sorted((tuple(r)[1:] for r in got), key=repr) == brute_force_history(rows, null_safe)
        assert len({r["id"] for r in got}) == len(got)
        current = [r["objectid"] for r in got if r["is_current"]]
        assert len(current) == len(set(current))
