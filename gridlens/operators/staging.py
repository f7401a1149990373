"""Staging: filter and project the raw feeds for one market and its system zone.

Filters and projections here reach the parquet scan (pushed filters, pruned
read schema); only the hourly resampling of telemetry shuffles, after a
map-side partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.config import DEFAULT, MarketConfig
from gridlens.functions.expressions import hour_ending


def newest_snapshot(objects: DataFrame) -> DataFrame:
    """Rows of the object list whose ``as_of`` is the greatest in the table."""
    latest = objects.agg(F.max("as_of").alias("_latest"))
    return objects.join(F.broadcast(latest), objects["as_of"] == latest["_latest"]).drop("_latest")


def stage_prices(prices: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """The main market's node prices; repeats, late rows and corrections all stay."""
    return prices.where(F.col("iso") == cfg.price_iso).select("objectid", "datetime", "dalmp", "rtlmp", "iso")


def stage_nodes(objects: DataFrame) -> DataFrame:
    """The newest object list of every market, unchanged."""
    return newest_snapshot(objects).select("objectid", "objectname", "objecttype", "zone")


def stage_nodes_by_market(objects: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """The newest object list restricted to the main market, keeping its code."""
    return (
        newest_snapshot(objects)
        .where(F.col("iso") == cfg.market_iso)
        .select("objectid", "objectname", "objecttype", "zone", "iso")
    )


def stage_times(times: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """The main market's calendar; ``marketday`` is copied, never derived."""
    return times.where(F.col("iso") == cfg.market_iso).select(
        "datetime", "marketday", "onpeak", "offpeak", "wepeak", "wdpeak"
    )


def stage_load_forecast(forecasts: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Every vintage of the system zone's load, wind and solar forecasts."""
    return forecasts.where(
        (F.col("objectid") == cfg.zone_objectid) & F.col("datatypeid").isin(*cfg.forecast_series)
    ).select("objectid", "datatypeid", "datetime", "value", "publishdate")


def stage_real_load(loads: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """The system zone's actual hourly load, not resampled."""
    return loads.where(F.col("objectid") == cfg.zone_objectid).select(
        "objectid", "datetime", F.col("rtload").alias("load_gen")
    )


def hourly_means(readings: DataFrame, keys: tuple[str, ...] = ("objectid", "datatypeid")) -> DataFrame:
    """Mean of the non-NULL values per key and hour-ending label.

    The mean stays decimal (exact sum over count), so later rounding to two
    decimals sees the unrounded value.  ``readings`` counts all rows.
    """
    return readings.groupBy(*keys, hour_ending("datetime").alias("datetime")).agg(
        F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("readings")
    )


def real_generation(gen: DataFrame, series: int, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """The system zone's actual generation of one series, per hour ending (decimal mean)."""
    zone = gen.where((F.col("objectid") == cfg.zone_objectid) & (F.col("datatypeid") == series))
    return hourly_means(zone.select("objectid", "datatypeid", "datetime", "value"), ("objectid",)).select(
        "objectid", "datetime", "mean_value"
    )


def zone_generation(gen: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Hourly means of the system zone's actual wind and solar from one pass over the telemetry.

    Keyed by ``datatypeid``; :func:`generation_series` picks one series out.
    Both series share one scan and one shuffle, and Spark reuses that
    exchange wherever a plan needs the two series side by side.
    """
    zone = gen.where(
        (F.col("objectid") == cfg.zone_objectid)
        & F.col("datatypeid").isin(cfg.wind_actual_series, cfg.solar_actual_series)
    )
    return hourly_means(zone.select("objectid", "datatypeid", "datetime", "value"))


def generation_series(hourly: DataFrame, series: int) -> DataFrame:
    """One series of :func:`zone_generation`, in the layout of :func:`real_generation`."""
    return hourly.where(F.col("datatypeid") == series).select("objectid", "datetime", "mean_value")


def stage_real_wind(gen: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Hourly mean of the system zone's actual wind (series 16 by default)."""
    return real_generation(gen, cfg.wind_actual_series, cfg).select(
        "objectid", "datetime", F.col("mean_value").cast("double").alias("wind_gen")
    )


def stage_real_solar(gen: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Hourly mean of the system zone's actual solar (series 650 by default)."""
    return real_generation(gen, cfg.solar_actual_series, cfg).select(
        "objectid", "datetime", F.col("mean_value").cast("double").alias("solar_gen")
    )


@dataclass
class Staging:
    """The staging tables the star schema and the reports are built from.

    ``real_wind`` and ``real_solar`` keep the exact decimal hourly mean in
    ``mean_value``; the staged tables expose it as a double.
    """

    prices: DataFrame
    times: DataFrame
    load_forecast: DataFrame
    real_load: DataFrame
    real_wind: DataFrame
    real_solar: DataFrame

    def forecast(self, series: int) -> DataFrame:
        return self.load_forecast.where(F.col("datatypeid") == series)


def build_staging(feeds, cfg: MarketConfig = DEFAULT) -> Staging:
    hourly = zone_generation(feeds.gen_readings, cfg)
    return Staging(
        prices=stage_prices(feeds.node_prices, cfg),
        times=stage_times(feeds.market_hours, cfg),
        load_forecast=stage_load_forecast(feeds.series_forecasts, cfg),
        real_load=stage_real_load(feeds.zone_loads, cfg),
        real_wind=generation_series(hourly, cfg.wind_actual_series),
        real_solar=generation_series(hourly, cfg.solar_actual_series),
    )
