"""The price fact: resolved prices, hour context, volatilities and slices.

Shape of the load (per slice):

* ``resolve_price_keys``: prices join the calendar and the node dimension on
  equality.  Both dimensions are bounded (calendar hours; one row per node).
* ``attach_current_zone``: every row is paired with the system zone's current
  version(s), an equi-join against that key's current rows.
* The *hour context* of a slice combines, per calendar hour, every forecast
  vintage and load row with the hourly actuals.  It depends only on the hour
  and is bounded by the calendar.  It is stored before prices join it, so Spark
  knows its size and normally broadcasts it: the large side never shuffles.
* *Price hours* reduce the prices to counts and sums per calendar row, in one
  pass.  Volatility and the reports are computed from them.
* Volatility is a sample standard deviation over the combined rows.  Each price
  row stands for as many combined rows as its hour context has rows, so the
  hourly moments are summed with that weight per market day (and month), instead
  of a window that would put a whole day or month in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.config import DEFAULT, MarketConfig
from gridlens.functions.expressions import net_load, to_measure
from gridlens.functions.keys import newest_rows, row_ids
from gridlens.functions.stats import stddev_from_moments
from gridlens.operators.staging import Staging
from gridlens.schemas import FACT_DDL, MEASURE_COLUMNS

LOAD_MEASURES = ["dalmp", "rtlmp", "daily_dalmp_stddev", "monthly_dalmp_stddev", "load_forecast",
                 "net_load_forecast", "rt_load", "net_load_rt"]
WIND_MEASURES = ["dalmp", "rtlmp", "wind_gen_forecast", "wind_gen_real"]
SOLAR_MEASURES = ["dalmp", "rtlmp", "solar_gen_forecast", "solar_gen_real"]
KEY_COLS = ["datetime", "objectid", "datetime_id", "price_nodes_id", "load_zone_id", "marketday"]


@dataclass
class Dimensions:
    datetime: DataFrame
    price_nodes: DataFrame
    load_zone: DataFrame
    generation_type: DataFrame


def resolve_price_keys(prices: DataFrame, calendar: DataFrame, nodes: DataFrame) -> DataFrame:
    """Prices with their calendar and node ids; unknown hours or nodes drop out.

    A calendar hour listed twice doubles its prices, as an inner join does.
    ``marketday`` of the calendar row is kept for the volatility and reports.
    """
    cal = calendar.select(F.col("id").alias("datetime_id"), "datetime", "marketday")
    node_ids = nodes.select(F.col("id").alias("price_nodes_id"), "objectid")
    p = prices.select("objectid", "datetime", "dalmp", "rtlmp")
    return p.join(cal, "datetime").join(node_ids, "objectid").select(
        "datetime", "objectid", "dalmp", "rtlmp", "datetime_id", "price_nodes_id", "marketday"
    )


def current_zone_ids(load_zone: DataFrame, cfg: MarketConfig = DEFAULT) -> list[int]:
    """Ids of the system zone's current versions: one normally, none or more if the dimension says so.

    These are the versions of a single key, so the list is tiny whatever the data size.
    """
    rows = load_zone.where((F.col("objectid") == cfg.zone_objectid) & F.col("is_current")).select("id").collect()
    return sorted(r["id"] for r in rows)


def attach_current_zone(resolved: DataFrame, load_zone: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Pair each resolved price with each current version of the system zone.

    No current version empties the result and two double it.  The version ids
    are attached as a literal array and exploded, so the large side is neither
    shuffled nor joined.
    """
    ids = current_zone_ids(load_zone, cfg)
    versions = F.array(*[F.lit(i).cast("bigint") for i in ids]) if ids else F.array().cast("array<bigint>")
    return resolved.withColumn("load_zone_id", F.explode(versions))


def latest_vintage(forecasts: DataFrame) -> DataFrame:
    """Keep the newest vintage per (objectid, datatypeid, datetime); ties and repeats stay."""
    return newest_rows(forecasts, ["objectid", "datatypeid", "datetime"], "publishdate")


def calendar_hours(calendar: DataFrame) -> DataFrame:
    return calendar.select("datetime").distinct()


def hour_context(calendar: DataFrame, parts: list[DataFrame]) -> DataFrame:
    """Left-join per-hour parts (each ``datetime`` plus value columns) onto calendar hours.

    Every part keeps all its rows of an hour, so the context holds every
    combination of forecast vintages and load rows of that hour, or one row of
    NULLs where a part has none.
    """
    ctx = calendar_hours(calendar)
    for part in parts:
        ctx = ctx.join(part, "datetime", "left")
    return ctx


def load_context(calendar: DataFrame, stg: Staging, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Per calendar hour, every combination of load/wind/solar forecast vintages and load rows."""
    return hour_context(calendar, [
        stg.forecast(cfg.load_forecast_series).select("datetime", F.col("value").alias("lf")),
        stg.forecast(cfg.wind_forecast_series).select("datetime", F.col("value").alias("wf")),
        stg.forecast(cfg.solar_forecast_series).select("datetime", F.col("value").alias("sf")),
        stg.real_load.select("datetime", F.col("load_gen").alias("ld")),
        stg.real_wind.select("datetime", F.col("mean_value").alias("w")),
        stg.real_solar.select("datetime", F.col("mean_value").alias("s")),
    ])


def generation_context(calendar: DataFrame, forecast: DataFrame, actual: DataFrame) -> DataFrame:
    """Per calendar hour, every forecast vintage of one series beside the hourly actual."""
    return hour_context(calendar, [
        forecast.select("datetime", F.col("value").alias("fc")),
        actual.select("datetime", F.col("mean_value").alias("act")),
    ])


CONTEXT_COLUMNS = ["lf", "wf", "sf", "ld", "w", "s"]


def fact_context(calendar: DataFrame, stg: Staging, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """The hour context of all three slices in one table, tagged by ``generation_type_id``.

    Wind rows carry ``wf`` and ``w``, solar rows ``sf`` and ``s``, load rows
    all six.  Joining prices to this one table builds every slice in a single
    pass over the prices.
    """
    load = load_context(calendar, stg, cfg).withColumn("generation_type_id", F.lit(cfg.load_type_id))
    wind = generation_context(calendar, stg.forecast(cfg.wind_forecast_series), stg.real_wind).select(
        "datetime", F.col("fc").alias("wf"), F.col("act").alias("w")
    ).withColumn("generation_type_id", F.lit(cfg.wind_type_id))
    solar = generation_context(calendar, stg.forecast(cfg.solar_forecast_series), stg.real_solar).select(
        "datetime", F.col("fc").alias("sf"), F.col("act").alias("s")
    ).withColumn("generation_type_id", F.lit(cfg.solar_type_id))
    out = load.unionByName(wind, allowMissingColumns=True).unionByName(solar, allowMissingColumns=True)
    return out.withColumn("generation_type_id", F.col("generation_type_id").cast("bigint")).select(
        "datetime", "generation_type_id", *CONTEXT_COLUMNS
    )


def context_weights(ctx: DataFrame) -> DataFrame:
    """How many combined rows each price row of an hour becomes."""
    return ctx.groupBy("datetime").agg(F.count(F.lit(1)).alias("_w"))


def price_hours(zoned: DataFrame) -> DataFrame:
    """Per calendar row: number of zoned prices, and count, sum and sum of squares of ``dalmp``.

    Both sums are exact (decimal).
    """
    x = F.col("dalmp")
    return zoned.groupBy("datetime_id", "datetime", "marketday").agg(
        F.count(F.lit(1)).alias("prices"),
        F.count(x).alias("n"),
        F.sum(x).alias("s1"),
        F.sum((x * x).cast("decimal(18,8)")).cast("decimal(28,8)").alias("s2"),
    )


def daily_moments(hours: DataFrame, ctx: DataFrame) -> DataFrame:
    """Moments of ``dalmp`` per market day, each price weighted by its hour's combined rows."""
    rows = hours.join(context_weights(ctx), "datetime")
    w = F.col("_w")
    return rows.groupBy("marketday").agg(
        F.sum(F.col("n") * w).alias("n"),
        F.sum(F.col("s1") * w.cast("decimal(6,0)")).alias("s1"),
        F.sum(F.col("s2") * w.cast("decimal(6,0)")).alias("s2"),
    )


def volatility_by(moments: DataFrame, *keys: str) -> DataFrame:
    """Pool daily moments by ``keys`` and return ``dalmp_stddev`` per group."""
    pooled = moments.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("s1").alias("s1"), F.sum("s2").alias("s2"))
    return pooled.select(*keys, stddev_from_moments(F.col("n"), F.col("s1"), F.col("s2")).alias("dalmp_stddev"))


def daily_volatility(moments: DataFrame) -> DataFrame:
    """Sample standard deviation of ``dalmp`` per market day."""
    return volatility_by(moments, "marketday")


def monthly_volatility(moments: DataFrame, month_key: str = "month") -> DataFrame:
    """Per month number (years pooled), or per (year, month) with ``month_key="year_month"``."""
    with_parts = moments.withColumn("month", F.month("marketday").cast("int")).withColumn(
        "year", F.year("marketday").cast("int")
    )
    if month_key == "year_month":
        return volatility_by(with_parts, "year", "month")
    return volatility_by(with_parts, "month")


def with_volatility(rows: DataFrame, moments: DataFrame) -> DataFrame:
    """``rows`` with the unrounded ``daily_sd`` and ``monthly_sd`` of their market day."""
    daily = daily_volatility(moments).withColumnRenamed("dalmp_stddev", "daily_sd")
    monthly = monthly_volatility(moments).withColumnRenamed("dalmp_stddev", "monthly_sd")
    return (
        rows.join(daily, "marketday", "left")
        .withColumn("month", F.month("marketday").cast("int"))
        .join(monthly, "month", "left")
        .drop("month")
    )


def combined_rows(zoned: DataFrame, ctx: DataFrame, moments: DataFrame | None,
                  cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Every combined row of the slices in ``ctx`` with all measures, unrounded.

    Measures a slice does not carry are NULL.  Volatilities belong to the load
    slice; without it ``moments`` can be None.
    """
    rows = zoned.join(ctx, "datetime")
    if moments is None:
        rows = rows.withColumns({"daily_sd": F.lit(None).cast("double"), "monthly_sd": F.lit(None).cast("double")})
    else:
        rows = with_volatility(rows, moments)
    t = F.col("generation_type_id")
    is_load, is_wind, is_solar = t == cfg.load_type_id, t == cfg.wind_type_id, t == cfg.solar_type_id
    return rows.select(
        *KEY_COLS,
        "generation_type_id",
        "dalmp",
        "rtlmp",
        F.when(is_load, F.col("daily_sd")).alias("daily_dalmp_stddev"),
        F.when(is_load, F.col("monthly_sd")).alias("monthly_dalmp_stddev"),
        F.when(is_load, F.col("lf")).alias("load_forecast"),
        F.when(is_load, net_load("lf", "wf", "sf")).alias("net_load_forecast"),
        F.when(is_load, F.col("ld")).alias("rt_load"),
        F.when(is_wind, F.col("wf")).alias("wind_gen_forecast"),
        F.when(is_wind, F.col("w")).alias("wind_gen_real"),
        F.when(is_solar, F.col("sf")).alias("solar_gen_forecast"),
        F.when(is_solar, F.col("s")).alias("solar_gen_real"),
        F.when(is_load, net_load("ld", "w", "s")).alias("net_load_rt"),
    )


def rounded(rows: DataFrame, measures: list[str], keys: list[str]) -> DataFrame:
    """Project ``keys`` and round each measure to two decimals."""
    return rows.select(*keys, *[to_measure(m).alias(m) for m in measures])


def fact_rows(rows: DataFrame) -> DataFrame:
    """Combined rows in the fact's column layout, measures rounded, no id yet."""
    return rows.select(
        "datetime_id", "price_nodes_id", "load_zone_id", "generation_type_id",
        *[to_measure(m).alias(m) for m in MEASURE_COLUMNS],
    )


def with_fact_ids(rows: DataFrame, start=1) -> DataFrame:
    """Give fact rows distinct ids and the declared column order."""
    cols = [c.split()[0] for c in FACT_DDL.split(", ")]
    return row_ids(rows, start=start).select(*cols)
