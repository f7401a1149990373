"""What prices mean for traders: spikes, storage spreads, the value of renewable output, net load, restatements."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.config import DEFAULT, MarketConfig
from gridlens.functions.expressions import exact_mean
from gridlens.operators.market import main_market, market_days


def trailing_median_sum(days: DataFrame, key: str, day: str, values: str, length: int) -> DataFrame:
    """``days`` with ``middle``: twice the exact median of the key's values over the ``length`` days before each day.

    ``days`` holds one row per key and day with an array of that day's values.
    A window then sees a key's days, not its single values.  Twice the median is
    the sum of the two middle values, which needs no rounding; it is NULL
    without earlier values.
    """
    number = F.datediff(F.col(day), F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy(key).orderBy(number).rangeBetween(-length, -1)
    # Each use of a plain column would sort the values again; inline gives them as a row that is made once.
    past = days.withColumn("_days", F.collect_list(values).over(before)).select(
        *days.columns, F.inline(F.array(F.struct(F.sort_array(F.flatten("_days")).alias("_past"))))
    )
    last = F.size("_past") - 1
    middle = F.get("_past", F.floor(last / 2).cast("int")) + F.get("_past", F.ceil(last / 2).cast("int"))
    return past.withColumn("middle", F.when(last >= 0, middle)).drop("_past")


def price_spike_days(latest: DataFrame, times: DataFrame, multiple: float = 5, history_days: int = 30,
                     cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Market days on which a node's real-time price exceeds ``multiple`` times its trailing median.

    The median covers the node's prices of the ``history_days`` before that day,
    or as many as there are.  Without history, or with a median that is not
    positive, nothing counts as a spike.
    """
    priced = main_market(latest, cfg).where(F.col("rtlmp").isNotNull()).join(market_days(times, cfg), "datetime")
    # In whole ten-thousandths, the last digit of a price, since Spark sorts arrays of integers much faster than decimals.
    whole = (F.col("rtlmp") * 10_000).cast("bigint")
    daily = priced.groupBy("objectid", "marketday").agg(F.collect_list(whole).alias("prices"))
    known = trailing_median_sum(daily, "objectid", "marketday", "prices", history_days).where(F.col("middle") > 0)
    limit = F.lit(Decimal(str(multiple))) * F.col("middle")
    spikes = known.withColumn("spikes", F.filter("prices", lambda p: 2 * p > limit)).where(F.size("spikes") > 0)
    highest = F.max(F.struct(F.array_max("spikes").alias("price"), (-F.col("objectid")).alias("node")))
    return spikes.groupBy("marketday").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.sum(F.size("spikes")).alias("spikes"),
        (highest["price"].cast("decimal(18,0)") * F.lit(Decimal("0.0001"))).cast("decimal(18,4)").alias("max_rtlmp"),
        (-highest["node"]).alias("max_objectid"),
    )


def storage_arbitrage_daily(latest: DataFrame, times: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Best pair of a buying and a later selling hour per node and market day, by day-ahead price.

    The best purchase for a sale is the lowest price before it, a running
    minimum, so pairs are never formed.  On ties the earliest purchase wins, then
    the earliest sale.  Days with fewer than two prices are left out.
    """
    priced = main_market(latest, cfg).where(F.col("dalmp").isNotNull()).join(market_days(times, cfg), "datetime")
    before = Window.partitionBy("objectid", "marketday").orderBy("datetime").rowsBetween(Window.unboundedPreceding, -1)
    cheapest = F.min(F.struct("dalmp", "datetime")).over(before)
    sales = priced.withColumn("buy", cheapest).where(F.col("buy").isNotNull())
    loss = (F.col("buy.dalmp") - F.col("dalmp")).alias("loss")
    best = F.min(F.struct(loss, F.col("buy.datetime").alias("buy"), F.col("datetime").alias("sell")))
    return sales.groupBy("objectid", "marketday").agg(best.alias("best")).select(
        "objectid", "marketday", F.col("best.buy").alias("buy_hour"), F.col("best.sell").alias("sell_hour"),
        (-F.col("best.loss")).alias("spread"),
    )


def renewable_capture_price(latest: DataFrame, times: DataFrame, generation: DataFrame,
                            cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Monthly price that wind and solar output earned, beside the plain mean price of the same hours.

    ``generation`` holds hourly means (``datatypeid``, ``datetime``,
    ``mean_value``) of the system zone.  An hour's price is the mean over all
    nodes.  Prices are reduced to one row per hour before they meet the output.
    """
    prices = main_market(latest, cfg).groupBy("datetime").agg(
        F.try_divide(F.sum("dalmp").cast("double"), F.count("dalmp").cast("double")).alias("price")
    ).where(F.col("price").isNotNull())
    output = generation.where(F.col("mean_value").isNotNull()).select(
        "datatypeid", "datetime", F.col("mean_value").cast("double").alias("output")
    )
    hours = output.join(market_days(times, cfg), "datetime").join(prices, "datetime")
    monthly = hours.groupBy(F.trunc("marketday", "month").alias("month"), "datatypeid").agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("price").alias("mean_price"),
        F.sum(F.col("price") * F.col("output")).alias("earned"),
        F.sum("output").alias("output"),
    )
    capture = F.when(F.col("output") > 0, F.col("earned") / F.col("output"))
    return monthly.withColumn("capture_price", capture).select(
        "month", "datatypeid", "hours", "mean_price", "capture_price",
        F.when(F.col("mean_price") > 0, F.col("capture_price") / F.col("mean_price")).alias("value_factor"),
    )


def price_by_net_load(latest: DataFrame, net_load: DataFrame, width: int = 5000,
                      cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Mean and spread of the system price at each level of net load, day-ahead and real-time.

    Levels are bands of ``width``, named by their lower end.  Every hour weighs
    the same; an hour without price or net load is left out of that market only.
    """
    prices = main_market(latest, cfg).groupBy("datetime").agg(
        exact_mean("dalmp").alias("dalmp"), exact_mean("rtlmp").alias("rtlmp")
    )
    pairs = F.array(
        F.struct(F.lit("day_ahead").alias("market"), F.col("dalmp").alias("price"), F.col("net_load_forecast").alias("net")),
        F.struct(F.lit("real_time").alias("market"), F.col("rtlmp").alias("price"), F.col("net_load_rt").alias("net")),
    )
    hours = net_load.join(prices, "datetime").select(F.inline(pairs))
    band = (F.floor(F.col("net") / width) * width).cast("bigint")
    return hours.where("price IS NOT NULL AND net IS NOT NULL").groupBy("market", band.alias("net_load_from")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("price").alias("mean_price"), F.stddev_samp("price").alias("price_stddev")
    )


def price_restatements(prices: DataFrame, times: DataFrame, delay_hours: int = 24,
                       cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Each market day's prices as first published beside the prices known now.

    A day is published ``delay_hours`` after the midnight that ends it, from the
    rows received before.  Both versions of a price come from one aggregation.
    """
    published_at = F.col("marketday").cast("timestamp_ntz") + F.expr(f"INTERVAL {24 + delay_hours} HOURS")
    row = F.struct("received_at", "dalmp", "rtlmp")
    versions = main_market(prices, cfg).join(market_days(times, cfg), "datetime").groupBy(
        "objectid", "datetime", "marketday"
    ).agg(F.max(F.when(F.col("received_at") < published_at, row)).alias("then"), F.max(row).alias("now"))
    differs = ~F.col("then.dalmp").eqNullSafe(F.col("now.dalmp")) | ~F.col("then.rtlmp").eqNullSafe(F.col("now.rtlmp"))
    return versions.groupBy("marketday").agg(
        F.count(F.lit(1)).alias("prices"),
        F.count(F.when(F.col("then").isNull(), 1)).alias("late_prices"),
        F.count(F.when(F.col("then").isNotNull() & differs, 1)).alias("corrected_prices"),
        exact_mean("then.dalmp").alias("published_dalmp"),
        exact_mean("now.dalmp").alias("current_dalmp"),
        exact_mean("then.rtlmp").alias("published_rtlmp"),
        exact_mean("now.rtlmp").alias("current_rtlmp"),
    )
