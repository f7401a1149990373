"""Market analytics over prices, load, forecasts and generation.

All of these aggregate with partial (map-side) aggregation before any shuffle,
and join only against tables bounded by the calendar (hours, days) or by the
object list, so a hot node, zone or hour cannot pile its rows onto one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.config import DEFAULT, MarketConfig
from gridlens.functions.expressions import exact_mean, hour_ending, safe_ratio, whole_hours_between
from gridlens.functions.stats import ols_columns
from gridlens.operators import dimensions as dims


def latest_prices(prices: DataFrame) -> DataFrame:
    """Newest version of each (objectid, datetime, iso) price.

    The newest has the greatest ``received_at``; among equals the greatest
    ``dalmp`` then ``rtlmp`` wins, NULLs lowest.  Corrections replace earlier
    values, exact repeats collapse.  One partially aggregated ``max`` of a struct.
    """
    best = prices.groupBy("objectid", "datetime", "iso").agg(
        F.max(F.struct("received_at", "dalmp", "rtlmp")).alias("v")
    )
    return best.select("objectid", "datetime", "iso", "v.dalmp", "v.rtlmp", "v.received_at")


def calendar_days(times: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Distinct (datetime, marketday) of the main market's calendar."""
    return times.where(F.col("iso") == cfg.market_iso).select("datetime", "marketday").distinct()


def calendar_datetimes(times: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    return times.where(F.col("iso") == cfg.market_iso).select("datetime").distinct()


def market_days(times: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """One market day per calendar datetime, the earliest if the calendar lists several."""
    return calendar_days(times, cfg).groupBy("datetime").agg(F.min("marketday").alias("marketday"))


def main_market(prices: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    return prices.where(F.col("iso") == cfg.price_iso)


def daily_onpeak_offpeak_prices(latest: DataFrame, times: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Mean prices per market day and period ('onpeak' or 'offpeak')."""
    periods = (
        times.where(F.col("iso") == cfg.market_iso)
        .select("datetime", "marketday", F.when(F.col("onpeak"), "onpeak").otherwise("offpeak").alias("period"))
        .distinct()
    )
    rows = main_market(latest, cfg).join(periods, "datetime")
    return rows.groupBy("marketday", "period").agg(
        exact_mean("dalmp").alias("mean_dalmp"),
        exact_mean("rtlmp").alias("mean_rtlmp"),
        F.count(F.lit(1)).alias("prices"),
    )


def dart_spread_daily(latest: DataFrame, times: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Per node and market day: hours with both prices, mean and largest absolute spread."""
    rows = (
        main_market(latest, cfg)
        .where(F.col("dalmp").isNotNull() & F.col("rtlmp").isNotNull())
        .join(calendar_days(times, cfg), "datetime")
        .withColumn("spread", F.col("dalmp") - F.col("rtlmp"))
    )
    return rows.groupBy("objectid", "marketday").agg(
        F.count(F.lit(1)).alias("hours"),
        exact_mean("spread").alias("mean_spread"),
        F.max(F.abs("spread")).cast("double").alias("max_abs_spread"),
    )


def congestion_spread_daily(latest: DataFrame, times: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Per node and market day: how far the node's day-ahead price sits from the system mean.

    The system mean of an hour is the mean day-ahead price over every node
    priced in that hour, a stand-in for the hub price; a node's distance from
    it measures congestion and losses between the node and the rest of the
    grid.  The hourly means are one row per calendar hour, a bound that lets
    them be broadcast back to the prices, so a node or hour holding many rows
    never lands in one task.
    """
    priced = (
        main_market(latest, cfg)
        .where(F.col("dalmp").isNotNull())
        .join(calendar_days(times, cfg), "datetime")
    )
    system = priced.groupBy("datetime").agg(
        (F.sum("dalmp").cast("double") / F.count(F.lit(1))).alias("system_dalmp")
    )
    rows = priced.join(F.broadcast(system), "datetime").withColumn(
        "spread", F.col("dalmp").cast("double") - F.col("system_dalmp")
    )
    return rows.groupBy("objectid", "marketday").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("spread").alias("mean_spread"),
        F.max(F.abs("spread")).alias("max_abs_spread"),
    )


def top_price_nodes_daily(latest: DataFrame, times: DataFrame, cfg: MarketConfig = DEFAULT,
                          k: int = 5) -> DataFrame:
    """The ``k`` nodes with the highest mean real-time price per market day.

    The ranking window sees one row per (day, node) after aggregation, and
    Spark pushes the rank limit below the shuffle as a per-partition top-k.
    """
    means = (
        main_market(latest, cfg)
        .join(calendar_days(times, cfg), "datetime")
        .groupBy("marketday", "objectid")
        .agg(exact_mean("rtlmp").alias("mean_rtlmp"))
        .where(F.col("mean_rtlmp").isNotNull())
    )
    w = Window.partitionBy("marketday").orderBy(F.col("mean_rtlmp").desc(), F.col("objectid").asc())
    ranked = means.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("marketday", F.col("rank").cast("int"), "objectid", "mean_rtlmp")


def negative_price_hours(latest: DataFrame, nodes: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Node-hours with negative real-time prices per zone and month."""
    zones = nodes.select("objectid", "zone")
    rows = main_market(latest, cfg).where(F.col("rtlmp").isNotNull()).join(zones, "objectid")
    out = rows.groupBy("zone", F.trunc(F.to_date("datetime"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("node_hours"),
        F.count(F.when(F.col("rtlmp") < 0, 1)).alias("negative_hours"),
    )
    return out.withColumn("share_negative", safe_ratio(F.col("negative_hours"), F.col("node_hours")))


def approx_daily_price_percentiles(prices: DataFrame, times: DataFrame, cfg: MarketConfig = DEFAULT,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of real-time prices per market day.

    ``percentile_approx`` keeps a mergeable quantile sketch per day (partial
    aggregation), returns actual values and errs by at most ``1/accuracy`` in rank.
    """
    rows = (
        main_market(prices, cfg)
        .where(F.col("rtlmp").isNotNull())
        .join(calendar_days(times, cfg), "datetime")
    )
    out = rows.groupBy("marketday").agg(
        F.count(F.lit(1)).alias("prices"),
        F.percentile_approx("rtlmp", [0.5, 0.95], accuracy).alias("p"),
    )
    return out.select("marketday", "prices", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"))


def approx_distinct_nodes_per_day(prices: DataFrame, times: DataFrame, cfg: MarketConfig = DEFAULT,
                                  rsd: float = 0.01) -> DataFrame:
    """Approximate distinct priced nodes per market day (HyperLogLog++ sketch)."""
    rows = (
        main_market(prices, cfg)
        .where(F.col("dalmp").isNotNull())
        .join(calendar_days(times, cfg), "datetime")
    )
    return rows.groupBy("marketday").agg(F.approx_count_distinct("objectid", rsd).alias("nodes"))


def calendar_span_join(ranges: DataFrame, times: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Every calendar datetime between each row's ``first`` and ``last`` (inclusive).

    Each range becomes one row per date it touches (so its rows grow with the
    output, not with the calendar), joins the calendar datetimes of that date
    on equality and is cut to its exact bounds.  No range is compared with the
    whole calendar.
    """
    cal = calendar_datetimes(times, cfg).withColumn("_day", F.to_date("datetime"))
    days = ranges.withColumn("_day", F.explode(F.sequence(F.to_date("first"), F.to_date("last"))))
    inside = (F.col("datetime") >= F.col("first")) & (F.col("datetime") <= F.col("last"))
    return days.join(cal, "_day").where(inside).drop("_day")


def zone_hourly_load_clean(loads: DataFrame, times: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """One load value per zone and calendar hour inside the zone's span.

    The value is the mean of the distinct non-NULL loads of that hour, so exact
    repeats count once and the two rows of the repeated autumn hour are
    averaged; hours with none are NULL, marking a gap.
    """
    values = (
        loads.where(F.col("rtload").isNotNull())
        .select("objectid", "datetime", "rtload")
        .distinct()
        .groupBy("objectid", "datetime")
        .agg(F.avg("rtload").alias("rtload"))
    )
    spans = loads.groupBy("objectid").agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"))
    grid = calendar_span_join(spans, times, cfg).select("objectid", "datetime")
    return grid.join(values, ["objectid", "datetime"], "left").select(
        "objectid", "datetime", F.col("rtload").cast("double").alias("rtload")
    )


def zone_daily_load_profile(clean: DataFrame, times: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Daily peak, mean and hour of the peak per zone (earliest hour on ties)."""
    rows = clean.where(F.col("rtload").isNotNull()).join(market_days(times, cfg), "datetime")
    # The smallest (-load, datetime) is the peak, the earliest hour on ties.
    peak = F.min(F.struct((-F.col("rtload")).alias("neg_load"), F.col("datetime").alias("at")))
    return rows.groupBy("objectid", "marketday").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("rtload").alias("mean_load"),
        F.max("rtload").alias("peak_load"),
        peak["at"].alias("peak_hour"),
    )


def load_forecast_error_by_lead(forecasts: DataFrame, clean: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Load forecast accuracy of every zone by whole hours of lead time."""
    f = (
        forecasts.where(
            (F.col("datatypeid") == cfg.load_forecast_series)
            & F.col("value").isNotNull()
            & F.col("publishdate").isNotNull()
        )
        .distinct()
        .select("objectid", "datetime", "publishdate", F.col("value").cast("double").alias("forecast"))
    )
    actual = clean.where(F.col("rtload").isNotNull() & (F.col("rtload") != 0)).select(
        "objectid", "datetime", F.col("rtload").alias("actual")
    )
    pairs = f.join(actual, ["objectid", "datetime"]).withColumn(
        "lead_hours", whole_hours_between("publishdate", "datetime")
    )
    err = F.col("actual") - F.col("forecast")
    return pairs.groupBy("objectid", "lead_hours").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.abs(err) / F.col("actual") * 100.0).alias("mape"),
        F.avg(-err).alias("bias"),
    )


def forecast_bias_fit(latest_forecasts: DataFrame, wind: DataFrame, solar: DataFrame,
                      cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Least-squares correction ``actual = intercept + slope * forecast`` per series."""
    actuals = wind.select("datetime", F.lit(cfg.wind_forecast_series).cast("bigint").alias("datatypeid"),
                          "mean_value").unionByName(
        solar.select("datetime", F.lit(cfg.solar_forecast_series).cast("bigint").alias("datatypeid"), "mean_value")
    )
    pairs = (
        latest_forecasts.where(
            F.col("datatypeid").isin(cfg.wind_forecast_series, cfg.solar_forecast_series) & F.col("value").isNotNull()
        )
        .join(actuals.where(F.col("mean_value").isNotNull()), ["datetime", "datatypeid"])
        .select("datatypeid", F.col("value").cast("double").alias("x"), F.col("mean_value").cast("double").alias("y"))
    )
    fit = ols_columns("y", "x")
    return pairs.groupBy("datatypeid").agg(
        fit["n"].alias("pairs"), fit["intercept"].alias("intercept"), fit["slope"].alias("slope")
    )


def net_load_hourly(stg_times: DataFrame, real_load: DataFrame, wind: DataFrame, solar: DataFrame,
                    latest_forecasts: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Hourly system net load (actual and forecast) from staging, one row per calendar datetime."""
    hours = stg_times.select("datetime").distinct()
    load = real_load.groupBy("datetime").agg(F.avg("load_gen").alias("load"))
    fc = latest_forecasts.groupBy("datetime").agg(
        *[F.avg(F.when(F.col("datatypeid") == s, F.col("value"))).alias(n)
          for s, n in zip(cfg.forecast_series, ["lf", "wf", "sf"])]
    )
    rows = (
        hours.join(load, "datetime", "left")
        .join(wind.select("datetime", F.col("mean_value").alias("w")), "datetime", "left")
        .join(solar.select("datetime", F.col("mean_value").alias("s")), "datetime", "left")
        .join(fc, "datetime", "left")
    )
    return rows.select(
        "datetime",
        (F.col("load") - F.col("w") - F.col("s")).cast("double").alias("net_load_rt"),
        (F.col("lf") - F.col("wf") - F.col("sf")).cast("double").alias("net_load_forecast"),
    )


def resource_zones(objects: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Zone of each resource in the newest snapshot that lists it unambiguously."""
    members = dims.clean_members(objects, cfg.resource_type)
    return members.groupBy("objectid").agg(F.max_by("zone", "as_of").alias("zone"))


def zone_hourly_generation(gen: DataFrame, objects: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Hourly wind and solar output per zone, summing its resources' hourly means."""
    readings = gen.where(F.col("datatypeid").isin(cfg.wind_actual_series, cfg.solar_actual_series))
    means = readings.groupBy("objectid", "datatypeid", hour_ending("datetime").alias("datetime")).agg(
        F.avg("value").alias("mean_value")
    )
    located = means.where(F.col("mean_value").isNotNull()).join(resource_zones(objects, cfg), "objectid")
    return located.groupBy("zone", "datatypeid", "datetime").agg(
        F.sum("mean_value").cast("double").alias("output"), F.count(F.lit(1)).alias("resources")
    )


def net_load_ramp_daily(net_load: DataFrame, times: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Per market day: the steepest hour-over-hour rise and fall of actual net load.

    The ramp of hour ``t`` is its net load minus that of ``t - 1 hour``; hours
    whose predecessor is missing or has no value give no ramp.  Evening ramps,
    when solar fades while load is still high, are what flexible generation
    must follow.  The hourly table is one row per calendar hour, so pairing
    each hour with its predecessor is an equi-join on a bounded table, not a
    window over the whole calendar in one task.
    """
    actual = net_load.select("datetime", F.col("net_load_rt").alias("net")).where(F.col("net").isNotNull())
    before = actual.select(
        (F.col("datetime") + F.expr("INTERVAL 1 HOUR")).alias("datetime"), F.col("net").alias("prev")
    )
    ramps = actual.join(before, "datetime").select("datetime", (F.col("net") - F.col("prev")).alias("ramp"))
    days = ramps.join(calendar_days(times, cfg), "datetime")
    return days.groupBy("marketday").agg(
        F.count(F.lit(1)).alias("ramp_hours"),
        F.max("ramp").alias("max_ramp_up"),
        F.min("ramp").alias("max_ramp_down"),
    )
