"""Load by region and beside the weather, from clean hourly loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.config import DEFAULT, MarketConfig
from gridlens.functions.expressions import exact_mean
from gridlens.operators.market import main_market, market_days


def regional_load_history(clean: DataFrame, times: DataFrame, zone_history: DataFrame,
                          cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Daily load per region, each load zone counted in the region it belonged to on that day.

    ``zone_history`` holds the versions of each zone with their validity.  Loads
    are summed per zone and day first, so a day meets only the few versions of
    its own zone.  A version counts from ``valid_from`` up to the day before
    ``valid_to``; days before a zone's first version are left out.  NULL is a
    region of its own.
    """
    hours = clean.where(F.col("rtload").isNotNull()).join(market_days(times, cfg), "datetime")
    daily = hours.groupBy("objectid", "marketday").agg(F.sum("rtload").alias("load"))
    return in_region(daily, zone_history).groupBy("marketday", "zone").agg(
        F.sum("load").alias("load"), F.count_distinct("objectid").alias("load_zones")
    )


def in_region(loads: DataFrame, zone_history: DataFrame) -> DataFrame:
    """Loads with the ``zone`` that their object belonged to on their ``marketday``; others drop out."""
    versions = zone_history.select("objectid", "zone", "valid_from", "valid_to")
    valid = (F.col("valid_from") <= F.col("marketday")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("marketday"))
    )
    return loads.join(versions, "objectid").where(valid).drop("valid_from", "valid_to")


def regional_load_cost(clean: DataFrame, times: DataFrame, zone_history: DataFrame, latest: DataFrame,
                       nodes: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Monthly cost of each region's load at the region's own hourly real-time price.

    A region's price is the mean over the nodes located in it.  Prices and loads
    are both reduced to one row per region and hour before they meet.  Hours
    without a price count in ``load`` only.
    """
    hours = clean.where(F.col("rtload").isNotNull()).join(market_days(times, cfg), "datetime")
    loads = in_region(hours, zone_history).groupBy("zone", "datetime", "marketday").agg(F.sum("rtload").alias("load"))
    prices = (
        main_market(latest, cfg).where(F.col("rtlmp").isNotNull())
        .join(nodes.select("objectid", "zone"), "objectid")
        .groupBy("zone", "datetime").agg(exact_mean("rtlmp").alias("price"))
    )
    monthly = loads.join(prices, ["zone", "datetime"], "left").groupBy(
        F.trunc("marketday", "month").alias("month"), "zone"
    ).agg(
        F.sum("load").alias("load"),
        F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("load"))), F.lit(0.0)).alias("priced_load"),
        F.sum(F.col("load") * F.col("price")).alias("cost"),
        F.avg("price").alias("mean_price"),
    )
    weighted = F.when(F.col("priced_load") > 0, F.col("cost") / F.col("priced_load"))
    return monthly.select("month", "zone", "load", "priced_load", "cost", weighted.alias("load_weighted_price"), "mean_price")


def hourly_temperature(weather: DataFrame) -> DataFrame:
    """One temperature per zone and hour: the mean of the distinct non-NULL readings."""
    readings = weather.where(F.col("temperature").isNotNull()).select("objectid", "datetime", "temperature").distinct()
    return readings.groupBy("objectid", "datetime").agg(F.avg("temperature").cast("double").alias("temperature"))


def zone_load_weather(clean: DataFrame, weather: DataFrame, times: DataFrame,
                      cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Daily load of each zone beside its temperature.

    Hours count separately for load and temperature, so a gap in one feed does
    not drop the other's value.  Days without any load are left out, days
    without temperature stay with NULLs.
    """
    days = market_days(times, cfg)
    loads = clean.where(F.col("rtload").isNotNull()).join(days, "datetime").groupBy("objectid", "marketday").agg(
        F.count(F.lit(1)).alias("load_hours"), F.avg("rtload").alias("mean_load")
    )
    warmth = hourly_temperature(weather).join(days, "datetime").groupBy("objectid", "marketday").agg(
        F.count(F.lit(1)).alias("temperature_hours"),
        F.avg("temperature").alias("mean_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
    )
    return loads.join(warmth, ["objectid", "marketday"], "left").select(
        "objectid", "marketday", "load_hours", "mean_load",
        F.coalesce("temperature_hours", F.lit(0)).cast("bigint").alias("temperature_hours"),
        "mean_temperature", "min_temperature", "max_temperature",
    )
