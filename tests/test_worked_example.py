"""Reports on the tiny market of ``tests/example.py``, checked against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridlens.operators import explore, facts, reports, staging
from gridlens.plans.star import StarBuild
from tests import example
from tests.example import D1, D2, H1, H2, H3, H4, Z, d


def build(spark, data=None, **kw) -> StarBuild:
    return StarBuild(spark, example.feeds(spark, data), **kw)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def approx(x, rel=1e-6):
    return pytest.approx(x, rel=rel)


def test_hour_ending_means(spark):
    st = build(spark)
    wind = by_key(st.staging.real_wind, "datetime")
    solar = by_key(st.staging.real_solar, "datetime")
    assert float(wind[H1]["mean_value"]) == 20 and float(wind[H2]["mean_value"]) == 50
    assert set(solar) == {H1} and float(solar[H1]["mean_value"]) == 10


def test_calendar_parts_come_from_datetime(spark):
    cal = by_key(build(spark).dim_datetime, "datetime")
    assert (cal[H2]["hour"], cal[H2]["day"], cal[H2]["marketday"]) == (0, 2, D1)
    assert len({r["id"] for r in cal.values()}) == 4


def test_slice_row_counts(spark):
    counts = {r["generation_type_id"]: r["rows"] for r in explore.fact_counts_by_type(build(spark).fact()).collect()}
    assert counts == {135690: 4, 135688: 4, 135689: 4}


def test_stored_volatility_and_net_load(spark):
    rows = build(spark).load_slice().collect()
    daily = {r["datetime"]: r["daily_dalmp_stddev"] for r in rows}
    assert daily[H1] == d("10.00") and daily[H2] == d("10.00") and daily[H3] is None
    assert {r["monthly_dalmp_stddev"] for r in rows} == {d("12.91")}
    h1 = [r for r in rows if r["datetime"] == H1][0]
    assert (h1["net_load_forecast"], h1["net_load_rt"]) == (d("77.00"), d("70.00"))
    assert all(r["net_load_forecast"] is None and r["net_load_rt"] is None for r in rows if r["datetime"] != H1)


def test_load_forecast_vs_actual(spark):
    st = build(spark)
    out = by_key(reports.load_forecast_vs_actual(st.hour_sums()), "marketday")
    assert out[D1]["avg_forecast"] == approx(136.666667) and out[D1]["avg_real_load"] == approx(133.333333)
    assert out[D2]["avg_forecast"] == approx(150) and out[D2]["avg_real_load"] is None


def test_price_volatility_report(spark):
    st = build(spark)
    out = by_key(reports.price_volatility_report(st.hour_sums()), "marketday")
    assert (out[D1]["daily_dalmp_stddev"], out[D1]["monthly_dalmp_stddev"]) == (approx(10), approx(12.91))
    assert out[D2]["daily_dalmp_stddev"] is None and out[D2]["monthly_dalmp_stddev"] == approx(12.91)


def errors(st, series, actual):
    return reports.forecast_error(st.dim_datetime, st.staging.forecast(series), actual).collect()


def test_forecast_errors(spark):
    st = build(spark)
    wind = {r["datetime"]: r for r in errors(st, 9285, st.staging.real_wind)}
    assert (float(wind[H1]["forecast"]), wind[H1]["actual"], wind[H1]["perc_error"]) == (25, 20, approx(20))
    assert (float(wind[H2]["forecast"]), wind[H2]["actual"], wind[H2]["perc_error"]) == (0, 50, None)
    solar = errors(st, 662, st.staging.real_solar)
    assert [(float(r["forecast"]), r["actual"], r["perc_error"]) for r in solar] == [(8, 10, approx(25))]


def test_renewable_share_hourly(spark):
    st = build(spark)
    out = by_key(reports.renewable_share_hourly(st.hour_sums(), st.dim_datetime), "datetime")
    assert out[H1]["renewables_share_perc"] == approx(30) and out[H2]["renewables_share_perc"] == approx(25)
    assert out[H3]["renewables_share_perc"] is None and out[H4]["renewables_share_perc"] is None


def test_volatility_vs_renewables(spark):
    st = build(spark)
    out = by_key(reports.volatility_vs_renewables(st.hour_sums()), "marketday")
    assert (out[D1]["daily_price_volatility"], out[D1]["renewables_share_perc"]) == (approx(10), approx(29))
    assert out[D2]["daily_price_volatility"] is None and out[D2]["renewables_share_perc"] is None
    hourly = by_key(reports.volatility_vs_renewables_hour_weighted(st.hour_sums()), "marketday")
    assert hourly[D1]["renewables_share_perc"] == approx(26.666667)


# ---------------------------------------------------------------- edge cases

def test_half_second_past_the_hour_stays_in_the_hour(spark):
    data = example.rows()
    data["gen_readings"].append((Z, 16, dt.datetime(2024, 1, 1, 23, 0, 0, 500000), d(60), dt.datetime(2024, 1, 3)))
    wind = by_key(build(spark, data).staging.real_wind, "datetime")
    assert float(wind[H1]["mean_value"]) == pytest.approx((10 + 30 + 60) / 3)


def test_hour_ending_ignores_session_time_zone(spark):
    from gridlens.functions.expressions import hour_ending

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 0, 1),)], "t timestamp_ntz")
        assert df.select(hour_ending("t").alias("h")).first()["h"] == dt.datetime(2024, 3, 10, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_second_wind_vintage_multiplies_rows_and_reweights(spark):
    data = example.rows()
    data["series_forecasts"].append((Z, 9285, H1, d(35), H1 - dt.timedelta(hours=2)))
    st = build(spark, data)
    counts = {r["generation_type_id"]: r["rows"] for r in explore.fact_counts_by_type(st.fact()).collect()}
    assert counts == {135690: 6, 135688: 6, 135689: 4}
    rows = st.load_slice().collect()
    assert {r["daily_dalmp_stddev"] for r in rows if r["datetime"] == H1} == {d("8.37")}
    assert {r["monthly_dalmp_stddev"] for r in rows} == {d("11.69")}
    out = by_key(reports.volatility_vs_renewables(st.hour_sums()), "marketday")
    assert out[D1]["renewables_share_perc"] == approx(29.705882)
    # With the newest vintage only, the load slice is back to one row per price.
    latest = build(spark, data, vintage="latest")
    assert latest.load_slice().count() == 4


def test_zero_load_gives_null_share(spark):
    data = example.rows()
    data["zone_loads"] = [(Z, H1, d(0)), (Z, H2, d(200))]
    st = build(spark, data)
    out = by_key(reports.renewable_share_hourly(st.hour_sums(), st.dim_datetime), "datetime")
    assert out[H1]["renewables_share_perc"] is None and out[H2]["renewables_share_perc"] == approx(25)


def test_error_divides_by_signed_forecast(spark):
    data = example.rows()
    data["series_forecasts"][1] = (Z, 9285, H1, d(-25), H1 - dt.timedelta(hours=20))
    st = build(spark, data)
    wind = {r["datetime"]: r for r in errors(st, 9285, st.staging.real_wind)}
    assert wind[H1]["perc_error"] == approx(-180)


def test_rounding_happens_once_on_output(spark):
    data = example.rows()
    at = dt.datetime(2024, 1, 1, 22, 30)
    received = dt.datetime(2024, 1, 3)
    data["gen_readings"] = [
        (Z, 16, at, d("1.00"), received), (Z, 16, at, d("1.01"), received),
        (Z, 650, at, d("1.00"), received), (Z, 650, at, d("1.01"), received),
    ]
    st = build(spark, data)
    wind = {r["datetime"]: r for r in errors(st, 9285, st.staging.real_wind)}
    assert wind[H1]["actual"] == pytest.approx(1.005)
    assert {r["wind_gen_real"] for r in st.wind_slice().collect() if r["datetime"] == H1} == {d("1.01")}
    assert {r["net_load_rt"] for r in st.load_slice().collect() if r["datetime"] == H1} == {d("97.99")}


def test_missing_system_zone_empties_the_fact(spark):
    data = example.rows()
    data["market_objects"] = [r for r in data["market_objects"] if r[0] != Z]
    st = build(spark, data)
    assert st.fact().count() == 0
    share = reports.renewable_share_hourly(st.hour_sums(), st.dim_datetime).collect()
    assert len(share) == 4 and all(r["renewables_share_perc"] is None for r in share)
    assert len(errors(st, 9285, st.staging.real_wind)) == 2


def test_node_market_filter_only_in_market_variant(spark):
    data = example.rows()
    data["market_objects"][1] = (2, "N2", "price_node", "X", "OTHER", D1)
    objects = example.feeds(spark, data).market_objects
    assert {r["objectid"] for r in staging.stage_nodes(objects).collect()} == {1, 2, Z}
    assert {r["objectid"] for r in staging.stage_nodes_by_market(objects).collect()} == {1, Z}


def test_daily_volatility_equals_plain_stddev_over_combined_rows(spark):
    data = example.rows()
    data["series_forecasts"].append((Z, 9285, H1, d(35), H1 - dt.timedelta(hours=2)))
    st = build(spark, data)
    combined = st.zoned.join(st.load_context, "datetime")
    plain = {r["marketday"]: r["sd"] for r in combined.groupBy("marketday").agg(F.stddev_samp("dalmp").alias("sd")).collect()}
    ours = {r["marketday"]: r["dalmp_stddev"] for r in facts.daily_volatility(st.moments).collect()}
    assert set(plain) == set(ours)
    for k, v in plain.items():
        assert (v is None and ours[k] is None) or ours[k] == pytest.approx(v, rel=1e-9)
