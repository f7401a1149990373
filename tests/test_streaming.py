"""Streams give the same tables as the batch jobs, also after a stop and a replayed batch."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from gridlens.operators import market, reports
from gridlens.operators import dimensions as dims
from gridlens.operators import staging
from gridlens.sources.feeds import read_feed
from gridlens.streaming import jobs as streams


def land(spark, source, feed, folder, order_col, files=3, where=None):
    df = read_feed(spark, source, feed)
    if where is not None:
        df = df.where(where)
    df.repartitionByRange(files, F.col(order_col).asc_nulls_first()).write.mode("append").parquet(folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_gen_hourly_means_survive_replayed_batch(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    base = tempfile.mkdtemp(prefix="run-")
    landing, sink_dir, ck = f"{base}/landing", f"{base}/sink", f"{base}/checkpoint"
    readings = read_feed(spark, source, "gen_readings")
    cut = readings.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    land(spark, source, "gen_readings", landing, "received_at", where=F.col("received_at") < F.lit(cut))
    streams.start_gen_hourly_means(spark, landing, sink_dir, ck, max_files_per_trigger=1).awaitTermination()
    land(spark, source, "gen_readings", landing, "received_at", where=F.col("received_at") >= F.lit(cut))

    handler = streams.gen_hourly_handler(streams.hourly_table(spark, sink_dir))

    def stop_after_sink(batch, batch_id):
        handler(batch, batch_id)
        raise RuntimeError("stopped on purpose after the sink wrote the batch")

    q = streams.read_stream(spark, landing, "gen_readings", 1).writeStream.foreachBatch(stop_after_sink).option(
        "checkpointLocation", ck).trigger(availableNow=True).start()
    try:
        q.awaitTermination()
    except Exception:
        pass
    streams.start_gen_hourly_means(spark, landing, sink_dir, ck, max_files_per_trigger=1).awaitTermination()

    got = streams.gen_hourly_means(spark, sink_dir)
    means = staging.hourly_means(readings).select(
        "objectid", "datatypeid", "datetime", F.col("mean_value").cast("double"), "readings")
    g, w = rows(got), rows(means)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert a[:3] == b[:3] and a[4] == b[4]
        assert (a[3] is None and b[3] is None) or abs(a[3] - b[3]) <= 1e-6 * max(1.0, abs(b[3]))


def test_prices_latest_equals_batch(spark, data_dir):
    source = f"{data_dir}/odd"
    base = tempfile.mkdtemp(prefix="run-")
    land(spark, source, "node_prices", f"{base}/landing", "received_at")
    streams.start_prices_latest(spark, f"{base}/landing", f"{base}/sink", f"{base}/ck",
                                max_files_per_trigger=1).awaitTermination()
    got = streams.prices_latest(spark, f"{base}/sink")
    want = market.latest_prices(read_feed(spark, source, "node_prices")).select(*got.columns)
    assert rows(got) == rows(want)


def test_forecast_error_stream_equals_batch(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    base = tempfile.mkdtemp(prefix="run-")
    land(spark, source, "series_forecasts", f"{base}/forecasts", "publishdate")
    land(spark, source, "gen_readings", f"{base}/readings", "received_at")
    hours = read_feed(spark, source, "market_hours")
    streams.start_forecast_error(spark, f"{base}/forecasts", f"{base}/readings", hours, f"{base}/sink",
                                 f"{base}/ck", max_files_per_trigger=1).awaitTermination()
    got = streams.forecast_error_table(spark, f"{base}/sink")
    stg_f = staging.stage_load_forecast(read_feed(spark, source, "series_forecasts")).where("datatypeid = 9285")
    wind = staging.real_generation(read_feed(spark, source, "gen_readings"), 16)
    cal = dims.build_dim_datetime(staging.stage_times(hours))
    want = reports.forecast_error(cal, stg_f, wind)
    g, w = rows(got), rows(want)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert a[:2] == b[:2]
        for x, y in zip(a[2:], b[2:]):
            assert (x is None and y is None) or abs(x - y) <= 1e-6 * max(1.0, abs(y))


def test_a_batch_rewrites_only_the_days_it_touches(spark):
    table = streams.price_table(spark, tempfile.mkdtemp(prefix="run-"))

    def merge(batch_id, *prices):
        rows = [(n, dt.datetime(2024, 1, day, 1), "E", Decimal(p), None, dt.datetime(2024, 2, received)) for n, day, p, received in prices]
        table.merge(spark.createDataFrame(rows, streams.PRICE_DDL), batch_id)
        return {(r["objectid"], r["datetime"].day): int(r["dalmp"]) for r in table.read().collect()}

    assert merge(0, (1, 1, 10, 1), (1, 2, 20, 1)) == {(1, 1): 10, (1, 2): 20}
    before = set(table.read().inputFiles())
    assert merge(1, (1, 2, 21, 2), (2, 2, 5, 1)) == {(1, 1): 10, (1, 2): 21, (2, 2): 5}
    assert len(before & set(table.read().inputFiles())) == 1
    # The same batch again changes nothing, and neither does an older version that arrives late.
    assert merge(1, (1, 2, 99, 3)) == {(1, 1): 10, (1, 2): 21, (2, 2): 5}
    assert merge(2, (1, 2, 98, 1)) == {(1, 1): 10, (1, 2): 21, (2, 2): 5}
    assert merge(3) == {(1, 1): 10, (1, 2): 21, (2, 2): 5}
