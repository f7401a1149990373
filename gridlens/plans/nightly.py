"""The nightly ELT run and the landing of raw feed files."""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.config import DEFAULT, MarketConfig
from gridlens.operators import explore, reports, staging
from gridlens.plans.star import StarBuild
from gridlens.schemas import FEED_DDL, TIME_SERIES_FEEDS, struct
from gridlens.sources.feeds import Feeds, feed_path, schema_problems, stored_schemas
from gridlens.sources.warehouse import Warehouse, ensure_checkpoint_dir, read_log, stored


def nightly_elt_run(spark: SparkSession, source_dir: str, wh: Warehouse | None = None,
                    cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Rebuild staging, dimensions, fact and the six reports from the raw feeds.

    Every feed's schema is checked before anything is written.  Each table is
    written as a new version and all of them are published together at the
    end, so a failing step leaves the previous run's tables in place.  Returns
    the fact's row count per generation type.
    """
    wh = wh or Warehouse.for_session(spark)
    ensure_checkpoint_dir(spark)
    feeds = Feeds(spark, source_dir)
    feeds.validate_all()

    # The hourly telemetry means are computed once for both series and
    # checkpointed: the staging tables, the fact and two reports all read them,
    # and each would otherwise scan and shuffle the telemetry again.  They keep
    # their exact decimal value for the fact.
    stg = staging.build_staging(feeds, cfg)
    hourly = staging.zone_generation(feeds.gen_readings, cfg).checkpoint()
    stg.real_wind = staging.generation_series(hourly, cfg.wind_actual_series)
    stg.real_solar = staging.generation_series(hourly, cfg.solar_actual_series)
    # Later steps read the staged tables, not the feeds again.
    stg.prices = wh.stage(stg.prices, "stg_prices")
    wh.stage(staging.stage_nodes(feeds.market_objects), "stg_nodes")
    stg.times = wh.stage(stg.times, "stg_times")
    stg.load_forecast = wh.stage(stg.load_forecast, "stg_load_forecast")
    stg.real_load = wh.stage(stg.real_load, "stg_real_load")
    for frame, measure, name in [(stg.real_wind, "wind_gen", "stg_real_wind"),
                                 (stg.real_solar, "solar_gen", "stg_real_solar")]:
        wh.stage(frame.select("objectid", "datetime", F.col("mean_value").cast("double").alias(measure)), name)

    star = StarBuild(spark, feeds, cfg)
    star.staging = stg
    calendar = wh.stage(star.dim_datetime, "dim_datetime")
    nodes = wh.stage(star.dim_price_nodes, "dim_price_nodes")
    zones = wh.stage(star.dim_load_zone, "dim_load_zone")
    wh.stage(star.dim_generation_type, "dim_generation_type")
    wh.stage(star.ambiguous_object_keys(), "ambiguous_object_keys")
    star.dim_datetime, star.dim_price_nodes, star.dim_load_zone = calendar, nodes, zones

    fact = wh.stage(star.fact(), "fact_power_prices")

    sums = stored(star.hour_sums())
    wh.stage(reports.load_forecast_vs_actual(sums), "report_load_forecast_vs_actual")
    wh.stage(reports.price_volatility_report(sums), "report_price_volatility")
    wh.stage(reports.forecast_error(calendar, stg.forecast(cfg.wind_forecast_series), stg.real_wind),
             "report_wind_forecast_error")
    wh.stage(reports.forecast_error(calendar, stg.forecast(cfg.solar_forecast_series), stg.real_solar),
             "report_solar_forecast_error")
    wh.stage(reports.renewable_share_hourly(sums, calendar), "report_renewable_share_hourly")
    wh.stage(reports.volatility_vs_renewables(sums), "report_volatility_vs_renewables")
    counts = wh.stage(explore.fact_counts_by_type(fact), "fact_counts_by_type")
    wh.publish()
    return counts


# ------------------------------------------------------------------ landing raw files

MANIFEST_DDL = "feed string, source_file string, rows bigint, landed_path string, loaded_at timestamp_ntz"
REJECT_DDL = "feed string, source_file string, problems string, checked_at timestamp_ntz"


def ingest_raw_feeds(spark: SparkSession, source_dir: str, wh: Warehouse | None = None,
                     feeds: tuple[str, ...] = TIME_SERIES_FEEDS) -> DataFrame:
    """Land every file of the time-series feeds into typed tables.

    Each file's stored schema is checked against the feed's declared schema; a
    mismatching file is rejected whole and recorded once with its problems; it
    is checked again by every run and landed once it is valid.  A feed's new files
    are landed by one write.  A manifest records landed files, so landing the same
    files again adds nothing.  Landed rows carry their source file and load time.
    Returns, per feed, the rows loaded so far and their time range.
    """
    wh = wh or Warehouse.for_session(spark)
    manifest_path = f"{wh.root}/_landing/manifest"
    rejects_path = f"{wh.root}/_landing/rejects"
    landed = {r["source_file"] for r in read_log(spark, manifest_path, MANIFEST_DDL).select("source_file").collect()}
    rejected = {tuple(r) for r in read_log(spark, rejects_path, REJECT_DDL).select("source_file", "problems").collect()}
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    manifest_rows, reject_rows = [], []
    for feed in feeds:
        declared = struct(FEED_DDL[feed])
        files = [f for f in spark.read.parquet(feed_path(source_dir, feed)).inputFiles() if f not in landed]
        valid = []
        for file, schema in stored_schemas(spark, files).items():
            problems = "; ".join(schema_problems(schema, declared))
            if not problems:
                valid.append(file)
            elif (file, problems) not in rejected:
                reject_rows.append((feed, file, problems, now))
        if valid:
            rows = spark.read.schema(declared).parquet(*map(unquote, valid)).withColumns(
                {"_source_file": F.input_file_name(), "_loaded_at": F.lit(now).cast("timestamp_ntz")}
            )
            path = wh.write_version(rows, f"landed/{feed}")
            counts = dict(spark.read.parquet(path).groupBy("_source_file").count().collect())
            manifest_rows += [(feed, file, counts.get(file, 0), path, now) for file in valid]
    if reject_rows:
        spark.createDataFrame(reject_rows, REJECT_DDL).coalesce(1).write.mode("append").parquet(rejects_path)
    if manifest_rows:
        spark.createDataFrame(manifest_rows, MANIFEST_DDL).coalesce(1).write.mode("append").parquet(manifest_path)

    manifest = read_log(spark, manifest_path, MANIFEST_DDL)
    out = None
    for feed in feeds:
        paths = [r["landed_path"] for r in manifest.where(F.col("feed") == feed).select("landed_path").distinct().collect()]
        # A feed without any accepted file is listed with no rows.
        rows = spark.read.parquet(*paths) if paths else spark.createDataFrame([], struct(FEED_DDL[feed]))
        summary = rows.agg(
            F.count(F.lit(1)).alias("rows_loaded"),
            F.min("datetime").alias("min_datetime"),
            F.max("datetime").alias("max_datetime"),
        ).select(F.lit(feed).alias("feed"), "*")
        out = summary if out is None else out.unionByName(summary)
    return out


def landing_rejects(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Files rejected by :func:`ingest_raw_feeds`, with the reason."""
    return read_log(spark, f"{wh.root}/_landing/rejects", REJECT_DDL)
