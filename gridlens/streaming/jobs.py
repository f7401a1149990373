"""Streaming jobs: hourly telemetry means, newest prices, wind forecast error.

Each job reads a landing folder of feed files as a stream and keeps its
progress in a checkpoint folder.  Batches are reduced with built-in
aggregations (map-side partial aggregation, no Python).  Telemetry means and
prices are merged into a stored table, a :class:`MergedTable`, where late rows
update what was written before; forecast errors go to a :class:`BatchLog`.  No
streaming state store is used, so nothing has to be dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlens.config import DEFAULT, MarketConfig
from gridlens.functions.expressions import hour_ending
from gridlens.operators import dimensions as dims
from gridlens.operators import market, reports, staging
from gridlens.schemas import FEED_DDL, struct
from gridlens.streaming.sinks import BatchLog, MergedTable

PARTIAL_DDL = "objectid bigint, datatypeid bigint, datetime timestamp_ntz, total decimal(38,4), valued bigint, readings bigint"
PRICE_DDL = "objectid bigint, datetime timestamp_ntz, iso string, dalmp decimal(18,4), rtlmp decimal(18,4), received_at timestamp_ntz"
FORECAST_DDL = "objectid bigint, datatypeid bigint, datetime timestamp_ntz, value decimal(18,4), publishdate timestamp_ntz"
ERROR_DDL = "datetime timestamp_ntz, forecast decimal(18,4), actual double, perc_error double"


def read_stream(spark: SparkSession, landing_dir: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(struct(FEED_DDL[feed]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
           name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ------------------------------------------------------------------ hourly telemetry means

def hourly_partials(readings: DataFrame) -> DataFrame:
    """Per object, series and hour-ending label: sum and count of values, count of rows."""
    return readings.groupBy("objectid", "datatypeid", hour_ending("datetime").alias("datetime")).agg(
        F.sum("value").cast("decimal(38,4)").alias("total"),
        F.count("value").alias("valued"),
        F.count(F.lit(1)).alias("readings"),
    )


def combined_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("objectid", "datatypeid", "datetime").agg(
        F.sum("total").cast("decimal(38,4)").alias("total"), F.sum("valued").alias("valued"),
        F.sum("readings").alias("readings"),
    )


def hourly_table(spark: SparkSession, sink_dir: str) -> MergedTable:
    return MergedTable(spark, sink_dir, PARTIAL_DDL, combined_partials)


def gen_hourly_handler(table: MergedTable):
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge(hourly_partials(batch), batch_id)

    return handle


def start_gen_hourly_means(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Resample generation telemetry to hour-ending means as files land."""
    stream = read_stream(spark, landing_dir, "gen_readings", max_files_per_trigger)
    return _start(stream, gen_hourly_handler(hourly_table(spark, sink_dir)), checkpoint, available_now)


def gen_hourly_means(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current hourly means, from the stored sums and counts."""
    return hourly_table(spark, sink_dir).read().select(
        "objectid", "datatypeid", "datetime",
        F.try_divide(F.col("total").cast("double"), F.nullif(F.col("valued"), F.lit(0)).cast("double"))
        .alias("mean_value"),
        "readings",
    )


# ------------------------------------------------------------------ newest prices

def price_table(spark: SparkSession, sink_dir: str) -> MergedTable:
    """Newest version of each price.  Taking the newest is associative, so merging batch by batch is exact."""
    return MergedTable(spark, sink_dir, PRICE_DDL, market.latest_prices)


def start_prices_latest(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Upsert the price feed into a newest-version-per-key table as files land."""
    stream = read_stream(spark, landing_dir, "node_prices", max_files_per_trigger)
    table = price_table(spark, sink_dir)
    return _start(stream, lambda batch, batch_id: table.merge(market.latest_prices(batch), batch_id), checkpoint, available_now)


def prices_latest(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The stored table of newest prices."""
    return price_table(spark, sink_dir).read()


# ------------------------------------------------------------------ wind forecast error

def forecast_error_handler(spark: SparkSession, sink_dir: str, calendar: DataFrame, cfg: MarketConfig):
    forecasts_log = BatchLog(spark, f"{sink_dir}/forecasts")
    partials_log = BatchLog(spark, f"{sink_dir}/wind_partials")
    errors_log = BatchLog(spark, f"{sink_dir}/errors")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fc = batch.where(F.col("_feed") == "forecast").select(
            "objectid", "datatypeid", "datetime", "value", "publishdate"
        )
        fc = staging.stage_load_forecast(fc, cfg).where(F.col("datatypeid") == cfg.wind_forecast_series)
        rd = batch.where(F.col("_feed") == "reading").select("objectid", "datatypeid", "datetime", "value")
        rd = rd.where((F.col("objectid") == cfg.zone_objectid) & (F.col("datatypeid") == cfg.wind_actual_series))
        forecasts_log.write(fc, batch_id)
        partials_log.write(hourly_partials(rd), batch_id)
        touched = fc.select("datetime").union(rd.select(hour_ending("datetime").alias("datetime"))).distinct()
        all_fc = forecasts_log.read(FORECAST_DDL).drop("batch_id").join(touched, "datetime")
        parts = partials_log.read(PARTIAL_DDL).join(touched, "datetime")
        actual = parts.groupBy("datetime").agg(
            F.try_divide(F.sum("total").cast("double"), F.nullif(F.sum("valued"), F.lit(0)).cast("double"))
            .alias("mean_value")
        )
        errors_log.write(reports.forecast_error(calendar, all_fc, actual), batch_id)

    return handle


def start_forecast_error(spark: SparkSession, forecast_dir: str, reading_dir: str, market_hours: DataFrame,
                         sink_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True, cfg: MarketConfig = DEFAULT) -> StreamingQuery:
    """Maintain the wind forecast error as forecast and reading files land.

    Both feeds run in one query (a union of the two streams), so every batch
    sees a consistent view.  A batch stores its forecasts and hourly partial
    sums, then recomputes the error rows of every hour it touched.
    """
    calendar = dims.build_dim_datetime(staging.stage_times(market_hours, cfg)).checkpoint(eager=True)
    cols = {
        "objectid": "bigint", "datatypeid": "bigint", "datetime": "timestamp_ntz",
        "value": "decimal(18,4)", "publishdate": "timestamp_ntz",
    }
    fc = read_stream(spark, forecast_dir, "series_forecasts", max_files_per_trigger).select(
        *[F.col(c).cast(t) for c, t in cols.items()], F.lit("forecast").alias("_feed")
    )
    rd = read_stream(spark, reading_dir, "gen_readings", max_files_per_trigger).select(
        *[(F.col(c) if c != "publishdate" else F.lit(None)).cast(t).alias(c) for c, t in cols.items()],
        F.lit("reading").alias("_feed"),
    )
    handler = forecast_error_handler(spark, sink_dir, calendar, cfg)
    return _start(fc.unionByName(rd), handler, checkpoint, available_now)


def forecast_error_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Current error rows: for every hour, the rows of the newest batch that revised it."""
    errors = BatchLog(spark, f"{sink_dir}/errors").read(ERROR_DDL)
    newest = errors.groupBy("datetime").agg(F.max("batch_id").alias("batch_id"))
    return errors.join(newest, ["datetime", "batch_id"]).select("datetime", "forecast", "actual", "perc_error")
