"""A load model per zone, learned from sums over all training hours and tested on later days.

The expected load of an hour is the zone's profile for that hour of the day, on
working days or weekends, moved by the temperature's distance from what is usual
at that hour.  Profiles and slopes are grouped aggregates, so zones are fitted in
parallel and no training row leaves its executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.config import DEFAULT, MarketConfig
from gridlens.operators.market import market_days
from gridlens.operators.regions import hourly_temperature

#: Days after which a training load weighs half as much.
HALF_LIFE = 30.0


def weighted_mean(value: str, weight: Column) -> Column:
    """Mean of the non-NULL values, by weight."""
    known = F.when(F.col(value).isNotNull(), weight)
    return F.try_divide(F.sum(F.col(value) * weight), F.sum(known))


def backtest_load_forecast_model(clean: DataFrame, weather: DataFrame, times: DataFrame, test_days: int = 30,
                                 cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Actual and predicted load of every zone and hour in the last ``test_days`` market days.

    Only earlier loads are learned from.  Zero loads are outages and teach
    nothing unless a zone has no others.  Without a temperature the profile alone
    predicts; an hour of the day never seen takes the zone's mean.  A zone
    without any training load is predicted as NULL.
    """
    days = market_days(times, cfg)
    loads = clean.where(F.col("rtload").isNotNull()).join(days, "datetime")
    newest = loads.agg(F.max("marketday")).scalar()
    rows = (
        loads.join(hourly_temperature(weather), ["objectid", "datetime"], "left")
        .withColumn("age", F.datediff(newest, "marketday") - (test_days - 1))
        .withColumns({"hour": F.hour("datetime"), "weekend": F.dayofweek("marketday").isin(1, 7)})
    )
    train = rows.where(F.col("age") > 0).withColumn(
        "weight", F.when(F.col("rtload") == 0, 1e-9).otherwise(F.pow(F.lit(0.5), F.col("age") / HALF_LIFE))
    )
    weight = F.col("weight")
    level = train.groupBy("objectid").agg(weighted_mean("rtload", weight).alias("level"))
    profile = train.groupBy("objectid", "hour", "weekend").agg(
        weighted_mean("rtload", weight).alias("usual_load"), weighted_mean("temperature", weight).alias("usual_temperature")
    )
    keys = ["objectid", "hour", "weekend"]
    apart = train.join(profile, keys).withColumn("warmer", F.col("temperature") - F.col("usual_temperature"))
    # A small constant keeps the slope near zero where temperature hardly varies.
    slope = apart.groupBy("objectid").agg(
        F.try_divide(
            F.sum(F.col("warmer") * (F.col("rtload") - F.col("usual_load")) * weight),
            F.sum(F.col("warmer") * F.col("warmer") * weight) + F.lit(1.0),
        ).alias("slope")
    )
    test = rows.where(F.col("age") <= 0).join(level, "objectid", "left").join(profile, keys, "left")
    test = test.join(slope, "objectid", "left")
    moved = F.coalesce(F.col("slope") * (F.col("temperature") - F.col("usual_temperature")), F.lit(0.0))
    return test.select(
        "objectid", "datetime", F.col("rtload").alias("actual"),
        (F.coalesce("usual_load", "level") + moved).alias("predicted"),
    )
