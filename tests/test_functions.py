"""Keys, newest-row selection and the newest price version on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridlens.functions.expressions import percent_error, whole_hours_between
from gridlens.functions.keys import dense_ids, newest_rows
from gridlens.functions.stats import stddev_from_moments
from gridlens.operators.market import latest_prices
from gridlens.plans.nightly import ingest_raw_feeds, landing_rejects
from gridlens.sources.feeds import FeedSchemaError, read_feed
from gridlens.sources.warehouse import Warehouse


def test_dense_ids_are_dense_and_segmented(spark):
    rows = [(k, "a" if k < 500 else "b") for k in range(1000)]
    df = spark.createDataFrame(rows, "k long, seg string")
    out = {r["k"]: r["id"] for r in dense_ids(df, ["k"], start=10, segment="seg").collect()}
    assert sorted(out.values()) == list(range(10, 1010))
    assert max(out[k] for k in range(500)) < min(out[k] for k in range(500, 1000))
    # Adding a later segment leaves earlier ids alone.
    more = df.unionByName(spark.createDataFrame([(5000, "c")], "k long, seg string"))
    again = {r["k"]: r["id"] for r in dense_ids(more, ["k"], start=10, segment="seg").collect()}
    assert all(again[k] == v for k, v in out.items()) and again[5000] == 1010


def test_dense_ids_of_empty_frame(spark):
    df = spark.createDataFrame([], "k long")
    assert dense_ids(df, ["k"]).count() == 0


def test_newest_rows_keep_ties_and_null_only_groups(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [(1, t1, 1), (1, t2, 2), (1, t2, 3), (2, None, 4), (2, None, 5), (3, None, 6), (3, t1, 7)]
    df = spark.createDataFrame(rows, "k long, p timestamp_ntz, v long")
    assert sorted(r["v"] for r in newest_rows(df, ["k"], "p").collect()) == [2, 3, 4, 5, 7]


def test_latest_price_breaks_ties_with_nulls_lowest(spark):
    t = dt.datetime(2024, 1, 1, 1)
    r1, r2 = dt.datetime(2024, 1, 1, 2), dt.datetime(2024, 1, 3)
    d = Decimal
    rows = [
        (1, t, d("10.0000"), d("1.0000"), "E", r1),
        (1, t, d("11.0000"), d("2.0000"), "E", r2),  # a correction arriving later wins
        (2, t, None, d("9.0000"), "E", r1),
        (2, t, d("3.0000"), None, "E", r1),  # same arrival: the non-null day-ahead price wins
        (2, t, d("3.0000"), None, "e", r1),  # another market code is another key
    ]
    df = spark.createDataFrame(rows, "objectid long, datetime timestamp_ntz, dalmp decimal(18,4), "
                                     "rtlmp decimal(18,4), iso string, received_at timestamp_ntz")
    got = {(r["objectid"], r["iso"]): (r["dalmp"], r["rtlmp"]) for r in latest_prices(df).collect()}
    assert got == {(1, "E"): (d("11.0000"), d("2.0000")), (2, "E"): (d("3.0000"), None), (2, "e"): (d("3.0000"), None)}


def test_percent_error_and_lead_hours(spark):
    df = spark.createDataFrame(
        [(20.0, 25.0, dt.datetime(2024, 1, 1, 0, 30), dt.datetime(2024, 1, 1, 2)),
         (20.0, 0.0, dt.datetime(2024, 1, 1, 3), dt.datetime(2024, 1, 1, 2, 59, 59))],
        "a double, f double, p timestamp_ntz, t timestamp_ntz")
    out = df.select(percent_error("a", "f").alias("e"), whole_hours_between("p", "t").alias("h")).collect()
    assert out[0]["e"] == 20.0 and out[0]["h"] == 1
    assert out[1]["e"] is None and out[1]["h"] == -1


def test_volatility_of_close_large_values_keeps_its_digits(spark):
    rows = spark.createDataFrame([(650_000, "4999.9900"), (650_000, "5000.0000")], "w long, x string")
    x = F.col("x").cast("decimal(18,4)")
    sums = rows.agg(F.sum("w").alias("n"), F.sum(x * F.col("w")).alias("s1"), F.sum((x * x).cast("decimal(24,8)") * F.col("w")).alias("s2"))
    got = sums.select(stddev_from_moments(F.col("n"), F.col("s1"), F.col("s2"))).first()[0]
    assert abs(got - 0.005 * (1_300_000 / 1_299_999) ** 0.5) < 1e-10


def test_every_file_of_a_feed_is_checked(spark, tmp_path):
    path = str(tmp_path / "zone_loads.parquet")
    good = spark.sql("select 1L objectid, timestamp_ntz'2024-01-01' datetime, cast(5 as decimal(18,4)) rtload")
    good.coalesce(1).write.parquet(path)
    good.drop("rtload").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(FeedSchemaError):
        read_feed(spark, str(tmp_path), "zone_loads")


def test_feeds_with_only_bad_files_are_listed_once(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "zone_loads.parquet"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for _ in range(2):
        assert ingest_raw_feeds(spark, str(tmp_path), wh, ("zone_loads",)).first()["rows_loaded"] == 0
    assert landing_rejects(spark, wh).count() == landing_rejects(spark, wh).select("source_file").distinct().count() > 0


def test_a_rejected_file_is_landed_once_it_is_corrected(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    folder = tmp_path / "zone_loads.parquet"
    folder.mkdir()
    bad = pa.table({"objectid": [1]})
    good = bad.append_column("datetime", pa.array([dt.datetime(2024, 1, 1)], pa.timestamp("us"))).append_column("rtload", pa.array([Decimal(5)], pa.decimal128(18, 4)))
    loaded = []
    for table in (bad, bad, good, good):
        pq.write_table(table, folder / "part-0.parquet")
        loaded.append(ingest_raw_feeds(spark, str(tmp_path), wh, ("zone_loads",)).first()["rows_loaded"])
    assert loaded == [0, 0, 1, 1]
    assert landing_rejects(spark, wh).count() == 1


def test_many_files_are_landed_by_one_write(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    folder = tmp_path / "zone_loads.parquet"
    folder.mkdir()
    good = pa.table({
        "objectid": [1, 2],
        "datetime": pa.array([dt.datetime(2024, 1, 1)] * 2, pa.timestamp("us")),
        "rtload": pa.array([Decimal(5), None], pa.decimal128(18, 4)),
    })
    for name in ("a b", "c%20d", "\u00e9", "plain"):
        pq.write_table(good, folder / f"{name}.parquet")
    pq.write_table(good.slice(0, 0), folder / "empty.parquet")
    pq.write_table(good.drop_columns("rtload"), folder / "short.parquet")
    pq.write_table(good.set_column(0, "objectid", pa.array(["1", "2"])), folder / "text.parquet")
    for _ in range(2):
        assert ingest_raw_feeds(spark, str(tmp_path), wh, ("zone_loads",)).first()["rows_loaded"] == 8
    manifest = spark.read.parquet(f"{wh.root}/_landing/manifest").collect()
    assert sorted(r["rows"] for r in manifest) == [0, 2, 2, 2, 2] and len({r["landed_path"] for r in manifest}) == 1
    problems = {r["source_file"].rsplit("/", 1)[1]: r["problems"] for r in landing_rejects(spark, wh).collect()}
    assert problems == {"short.parquet": "missing column rtload", "text.parquet": "column objectid is string, expected bigint"}


def test_tables_published_together_appear_together(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for rows in (2, 3):
        for name in ("prices", "landed/nodes"):
            wh.stage(spark.range(rows), name)
        assert wh.exists("prices") == wh.exists("landed/nodes") == (rows == 3)
        wh.publish()
        assert wh.read("prices").count() == wh.read("landed/nodes").count() == rows
    assert len([f for f in (tmp_path / "wh" / "_commits").iterdir() if f.suffix == ".parquet"]) == 2
