"""The six chart reports and the statistics built on them.

Reports 5 and 6 combine the fact's three slices per calendar hour.  Written as
joins on the hour alone, they form every (load, wind, solar) combination of an
hour: cubic in the number of price nodes.  Sums over such a product factorise,
so each slice is summed once per hour and the sums are combined with the row
counts of the other slices:

    m_X         = max(rows of slice X in the hour, 1)   (an empty side pads one NULL row)
    numerator   = m_L * (m_S * sum(wind) + m_W * sum(solar))
    denominator = m_W * m_S * sum(load)

which equals the sums over the full product in linear time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.config import DEFAULT, MarketConfig
from gridlens.functions.expressions import percent_error, renewable_output, safe_ratio, to_measure
from gridlens.functions.stats import ols_columns, pearson
from gridlens.operators.explore import first_n
from gridlens.operators.facts import with_volatility


def hour_sums(price_hours: DataFrame, ctx: DataFrame, moments: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Per calendar row with prices: row counts and measure sums of each slice of the fact.

    A slice holds every combination of an hour's prices and context rows.  A
    measure depends on the price's day or on the context row alone, so its sum
    over the slice is its sum over one side times the other side's count.  The
    combinations are never formed.
    """
    t = F.col("generation_type_id")
    is_l, is_w, is_s = t == cfg.load_type_id, t == cfg.wind_type_id, t == cfg.solar_type_id
    measures = {"LF": (is_l, "lf"), "L": (is_l, "ld"), "W": (is_w, "w"), "S": (is_s, "s")}
    per_hour = ctx.groupBy("datetime").agg(
        *[F.count(F.when(here, 1)).alias(f"r{k}") for k, here in (("L", is_l), ("W", is_w), ("S", is_s))],
        *[F.sum(F.when(here, to_measure(c))).alias(f"s{k}") for k, (here, c) in measures.items()],
        *[F.count(F.when(here, F.col(c))).alias(f"k{k}") for k, (here, c) in measures.items()],
    )
    rows = with_volatility(price_hours.join(per_hour, "datetime"), moments)
    prices = F.col("prices")
    volatilities = {"V": to_measure("daily_sd"), "M": to_measure("monthly_sd")}
    return rows.select(
        "datetime_id", "datetime", "marketday",
        *[(prices * F.col(f"r{k}")).alias(f"n{k}") for k in "LWS"],
        *[(prices * F.col(f"s{k}").cast("double")).alias(k) for k in measures],
        *[(prices * F.col(f"k{k}")).alias(f"c{k}") for k in measures],
        *[F.try_divide(F.col(f"s{k}").cast("double"), F.col(f"k{k}")).alias(f"{k}_mean") for k in "LWS"],
        *[(prices * F.col("rL") * sd.cast("double")).alias(k) for k, sd in volatilities.items()],
        *[F.when(sd.isNotNull(), prices * F.col("rL")).otherwise(0).alias(f"c{k}") for k, sd in volatilities.items()],
    )


def load_forecast_vs_actual(sums: DataFrame, limit: int | None = None) -> DataFrame:
    """Daily means of the stored load forecast and actual load of the load slice.

    Each hour weighs by its number of rows (nodes times vintages).
    """
    out = sums.where(F.col("nL") > 0).groupBy("marketday").agg(
        safe_ratio(F.sum("LF"), F.sum("cLF")).alias("avg_forecast"),
        safe_ratio(F.sum("L"), F.sum("cL")).alias("avg_real_load"),
    )
    return first_n(out, ["marketday"], limit) if limit else out


def price_volatility_report(sums: DataFrame, limit: int | None = None) -> DataFrame:
    """Daily means of the stored daily and monthly volatility over all fact rows."""
    out = sums.where(F.col("nL") + F.col("nW") + F.col("nS") > 0).groupBy("marketday").agg(
        safe_ratio(F.sum("V"), F.sum("cV")).alias("daily_dalmp_stddev"),
        safe_ratio(F.sum("M"), F.sum("cM")).alias("monthly_dalmp_stddev"),
    )
    return first_n(out, ["marketday"], limit) if limit else out


def forecast_error(calendar: DataFrame, forecasts: DataFrame, actual: DataFrame,
                   limit: int | None = None) -> DataFrame:
    """Percentage error of every forecast vintage against the hourly actual.

    Only hours with a calendar row, a forecast and an actual appear; the error
    divides by the signed forecast.  ``actual`` carries the hourly ``mean_value``.
    """
    cal = calendar.select("datetime")
    f = forecasts.select("datetime", F.col("value").alias("forecast"))
    a = actual.select("datetime", F.col("mean_value").cast("double").alias("actual"))
    out = f.join(cal, "datetime").join(a, "datetime").select(
        "datetime", "forecast", "actual", percent_error("actual", "forecast").alias("perc_error")
    )
    return first_n(out, ["datetime", "forecast"], limit) if limit else out


def _combination_terms(sums: DataFrame) -> DataFrame:
    m = {k: F.greatest(F.coalesce(F.col(f"n{k}"), F.lit(0)), F.lit(1)) for k in "LWS"}
    w = F.coalesce(F.col("W"), F.lit(0))
    s = F.coalesce(F.col("S"), F.lit(0))
    return sums.select(
        "*",
        (m["L"] * (m["S"] * w + m["W"] * s)).alias("num"),
        (m["W"] * m["S"] * F.col("L")).alias("den"),
        (m["W"] * m["S"] * F.col("V")).alias("vol_sum"),
        (m["W"] * m["S"] * F.col("cV")).alias("vol_n"),
    )


def renewable_share_hourly(sums: DataFrame, calendar: DataFrame, limit: int | None = None) -> DataFrame:
    """Wind plus solar as a percentage of load for every calendar hour.

    Hours without fact rows appear with NULL, as does an hour whose load sum is
    NULL or zero.
    """
    cal = calendar.select(F.col("id").alias("datetime_id"), "datetime")
    rows = cal.join(_combination_terms(sums).drop("datetime"), "datetime_id", "left")
    out = rows.groupBy("datetime").agg(
        safe_ratio(F.sum(F.coalesce("num", F.lit(0))), F.sum("den"), 100.0).alias("renewables_share_perc")
    )
    return first_n(out, ["datetime"], limit) if limit else out


def volatility_vs_renewables(sums: DataFrame, limit: int | None = None) -> DataFrame:
    """Daily volatility beside the daily renewable share, hours weighted by slice products."""
    rows = _combination_terms(sums).where(F.col("nL") > 0)
    out = rows.groupBy("marketday").agg(
        safe_ratio(F.sum("vol_sum"), F.sum("vol_n")).alias("daily_price_volatility"),
        safe_ratio(F.sum("num"), F.sum("den"), 100.0).alias("renewables_share_perc"),
    )
    return first_n(out, ["marketday"], limit) if limit else out


def volatility_vs_renewables_hour_weighted(sums: DataFrame) -> DataFrame:
    """Daily volatility beside renewable share where every hour weighs the same."""
    return sums.where(F.col("nL") > 0).groupBy("marketday").agg(
        safe_ratio(F.sum("V"), F.sum("cV")).alias("daily_price_volatility"),
        safe_ratio(F.sum(renewable_output("W_mean", "S_mean")), F.sum("L_mean"), 100.0).alias("renewables_share_perc"),
    )


def volatility_renewables_correlation(daily: DataFrame) -> DataFrame:
    """Pearson correlation across days of volatility and renewable share."""
    pairs = daily.where(F.col("daily_price_volatility").isNotNull() & F.col("renewables_share_perc").isNotNull())
    return pairs.agg(
        F.count(F.lit(1)).alias("days"),
        pearson("daily_price_volatility", "renewables_share_perc").alias("correlation"),
    )


def volatility_renewables_regression(daily: DataFrame) -> DataFrame:
    """Least-squares line of daily volatility in the renewable share."""
    pairs = daily.where(F.col("daily_price_volatility").isNotNull() & F.col("renewables_share_perc").isNotNull())
    fit = ols_columns("daily_price_volatility", "renewables_share_perc")
    return pairs.agg(
        fit["n"].alias("days"), fit["intercept"].alias("intercept"), fit["slope"].alias("slope"),
        fit["r2"].alias("r2"),
    )
