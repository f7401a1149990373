"""One job per query: each takes a Spark session and the folder of raw feeds.

Jobs read the feeds (validated against their declared schemas), run the
operators and return the result as a DataFrame.  Jobs whose purpose is a
stored table write it to the session's warehouse (a versioned table under the
shared folder named by ``spark.checkpoint.dir``) and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.config import DEFAULT, MarketConfig
from gridlens.operators import dimensions as dims
from gridlens.operators import explore, facts, forecasts, load_model, market, quality, regions, reports, staging, trading
from gridlens.plans import load, nightly
from gridlens.plans.star import StarBuild, current_as_of
from gridlens.schemas import DIM_DDL, FACT_DDL, STAR_FEEDS, typed
from gridlens.sources.feeds import Feeds
from gridlens.sources.warehouse import Warehouse, ensure_checkpoint_dir


def _feeds(spark: SparkSession, source_dir: str) -> Feeds:
    ensure_checkpoint_dir(spark)
    return Feeds(spark, source_dir)


def _wh(spark: SparkSession) -> Warehouse:
    return Warehouse.for_session(spark)


def _star(spark: SparkSession, source_dir: str, cfg: MarketConfig = DEFAULT, vintage: str = "all") -> StarBuild:
    return StarBuild(spark, _feeds(spark, source_dir), cfg, vintage=vintage)


# ------------------------------------------------------------------ staging

def stage_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main-market prices, written as staging table stg_prices."""
    return _wh(spark).replace(staging.stage_prices(_feeds(spark, source_dir).node_prices), "stg_prices")


def stage_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest object list of all markets, written as stg_nodes."""
    return _wh(spark).replace(staging.stage_nodes(_feeds(spark, source_dir).market_objects), "stg_nodes")


def stage_nodes_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest object list of the main market only, with its market code."""
    return staging.stage_nodes_by_market(_feeds(spark, source_dir).market_objects)


def stage_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main-market calendar, written as stg_times."""
    return _wh(spark).replace(staging.stage_times(_feeds(spark, source_dir).market_hours), "stg_times")


def stage_load_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vintage of the system zone's load, wind and solar forecasts (stg_load_forecast)."""
    df = staging.stage_load_forecast(_feeds(spark, source_dir).series_forecasts)
    return _wh(spark).replace(df, "stg_load_forecast")


def stage_real_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The system zone's actual load (stg_real_load)."""
    return _wh(spark).replace(staging.stage_real_load(_feeds(spark, source_dir).zone_loads), "stg_real_load")


def stage_real_wind(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour-ending means of the system zone's actual wind (stg_real_wind)."""
    return _wh(spark).replace(staging.stage_real_wind(_feeds(spark, source_dir).gen_readings), "stg_real_wind")


def stage_real_solar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour-ending means of the system zone's actual solar (stg_real_solar)."""
    return _wh(spark).replace(staging.stage_real_solar(_feeds(spark, source_dir).gen_readings), "stg_real_solar")


def latest_forecast_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest vintage of each staged forecast series and hour."""
    return facts.latest_vintage(staging.stage_load_forecast(_feeds(spark, source_dir).series_forecasts))


# ------------------------------------------------------------------ exploration

def list_load_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load zones of the newest object snapshot."""
    return explore.list_load_zones(_feeds(spark, source_dir).market_objects)


def search_data_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Series ids whose type name mentions load, wind or solar."""
    return explore.search_data_types(_feeds(spark, source_dir).series_catalog)


def search_forecast_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog rows whose series name mentions forecast."""
    return explore.search_series(_feeds(spark, source_dir).series_catalog, "forecast")


def forecast_series_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which series each object has forecasts for."""
    return explore.forecast_series_inventory(_feeds(spark, source_dir).series_forecasts)


def preview_prices(spark: SparkSession, source_dir: str, n: int = 50) -> DataFrame:
    """Fifty rows of the price feed, as read."""
    return explore.preview_table(_feeds(spark, source_dir).node_prices, n)


# ------------------------------------------------------------------ dimensions

def _replace_dimension(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return _wh(spark).replace(typed(df, DIM_DDL[name]), name)


def build_dim_datetime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension, written as dim_datetime."""
    times = staging.stage_times(_feeds(spark, source_dir).market_hours)
    return _replace_dimension(spark, dims.build_dim_datetime(times), "dim_datetime")


def distinct_price_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct price nodes of the newest snapshot (merge source of dim_price_nodes)."""
    return dims.distinct_members(_feeds(spark, source_dir).market_objects, DEFAULT.price_node_type)


def distinct_load_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct load zones of the newest snapshot (merge source of dim_load_zone)."""
    return dims.distinct_members(_feeds(spark, source_dir).market_objects, DEFAULT.load_zone_type)


def _report_ambiguous(wh: Warehouse, objects: DataFrame, objecttype: str, name: str) -> None:
    wh.replace(dims.ambiguous_keys(objects, objecttype), name)


def replay_dim_price_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-1 node dimension over every snapshot; reports ambiguous keys, writes dim_price_nodes."""
    objects = _feeds(spark, source_dir).market_objects
    wh = _wh(spark)
    _report_ambiguous(wh, objects, DEFAULT.price_node_type, "ambiguous_price_nodes")
    return _replace_dimension(spark, dims.replay_scd1(objects, DEFAULT.price_node_type), "dim_price_nodes")


def upsert_dim_price_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the newest snapshot into the node dimension built from the earlier ones."""
    objects = _feeds(spark, source_dir).market_objects
    wh = _wh(spark)
    target = dims.replay_scd1(dims.before_newest(objects), DEFAULT.price_node_type).checkpoint(eager=True)
    source, _ = dims.newest_clean_members(objects, DEFAULT.price_node_type)
    newest = objects.where(F.col("as_of") == current_as_of(objects))
    _report_ambiguous(wh, newest, DEFAULT.price_node_type, "ambiguous_price_nodes")
    return _replace_dimension(spark, dims.scd1_merge(target, source), "dim_price_nodes")


def _zone_target_and_source(objects: DataFrame, null_safe: bool = False):
    target = dims.replay_scd2(dims.before_newest(objects), DEFAULT.load_zone_type, null_safe).checkpoint(eager=True)
    source, _ = dims.newest_clean_members(objects, DEFAULT.load_zone_type)
    return target, source, current_as_of(objects)


def close_dim_load_zone(spark: SparkSession, source_dir: str, null_safe: bool = False) -> DataFrame:
    """Close current zone versions that the newest snapshot changes."""
    objects = _feeds(spark, source_dir).market_objects
    target, source, as_of = _zone_target_and_source(objects, null_safe)
    return dims.scd2_close(target, source, as_of, null_safe)


def close_dim_load_zone_null_safe(spark: SparkSession, source_dir: str) -> DataFrame:
    """As close_dim_load_zone, where a change to or from NULL also closes a version."""
    objects = _feeds(spark, source_dir).market_objects
    target = dims.replay_scd2(dims.before_newest(objects), DEFAULT.load_zone_type).checkpoint(eager=True)
    source, _ = dims.newest_clean_members(objects, DEFAULT.load_zone_type)
    return dims.scd2_close(target, source, current_as_of(objects), null_safe=True)


def open_dim_load_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open versions for new and just-closed zones; writes the next dim_load_zone."""
    objects = _feeds(spark, source_dir).market_objects
    target, source, as_of = _zone_target_and_source(objects)
    closed = dims.scd2_close(target, source, as_of).checkpoint(eager=True)
    return _replace_dimension(spark, dims.scd2_open(closed, source, as_of), "dim_load_zone")


def unmatched_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest-snapshot zone rows without a current version after the close step."""
    objects = _feeds(spark, source_dir).market_objects
    target, source, as_of = _zone_target_and_source(objects)
    closed = dims.scd2_close(target, source, as_of)
    return dims.unmatched_members(closed, dims.distinct_members(objects, DEFAULT.load_zone_type))


def replay_dim_load_zone(spark: SparkSession, source_dir: str, null_safe: bool = False) -> DataFrame:
    """Type-2 zone history over every snapshot; reports ambiguous keys, writes dim_load_zone."""
    objects = _feeds(spark, source_dir).market_objects
    wh = _wh(spark)
    _report_ambiguous(wh, objects, DEFAULT.load_zone_type, "ambiguous_load_zones")
    return _replace_dimension(spark, dims.replay_scd2(objects, DEFAULT.load_zone_type, null_safe), "dim_load_zone")


def replay_dim_load_zone_null_safe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 zone history where changes to or from NULL open new versions."""
    return replay_dim_load_zone(spark, source_dir, null_safe=True)


# ------------------------------------------------------------------ fact

def resolve_price_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main-market prices with calendar and node ids."""
    return _star(spark, source_dir).resolved.drop("marketday")


def attach_current_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolved prices paired with the system zone's current version(s)."""
    return _star(spark, source_dir).zoned.select(
        "datetime_id", "price_nodes_id", "datetime", "objectid", "dalmp", "rtlmp", "load_zone_id"
    )


def fact_load_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load slice of the price fact (every forecast vintage)."""
    return _star(spark, source_dir).load_slice()


def fact_load_slice_latest_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load slice built from the newest forecast vintage of each hour only."""
    return _star(spark, source_dir, vintage="latest").load_slice()


def fact_wind_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wind slice of the price fact."""
    return _star(spark, source_dir).wind_slice()


def fact_solar_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Solar slice of the price fact."""
    return _star(spark, source_dir).solar_slice()


def daily_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample standard deviation of day-ahead prices per market day, as in the load slice."""
    return facts.daily_volatility(_star(spark, source_dir).moments)


def monthly_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month number, years pooled."""
    return facts.monthly_volatility(_star(spark, source_dir).moments)


def monthly_volatility_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar year and month."""
    return facts.monthly_volatility(_star(spark, source_dir).moments, month_key="year_month")


def load_fact_power_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the whole fact after the four dimensions; writes fact_power_prices."""
    wh = _wh(spark)
    star = StarBuild(spark, _feeds(spark, source_dir), DEFAULT, warehouse=wh)
    star.dimensions()
    return wh.replace(typed(star.fact(), FACT_DDL), "fact_power_prices")


def check_stored_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star schema, then report per stored column its type, NULLs, repeated ids and unresolved keys."""
    load_fact_power_prices(spark, source_dir)
    wh = _wh(spark)
    tables = {name: wh.read(name) for name in (*DIM_DDL, "fact_power_prices")}
    keys = {f"{name.removeprefix('dim_')}_id": tables[name] for name in DIM_DDL}
    report = None
    for name, table in tables.items():
        part = quality.column_report(table, name, keys if name == "fact_power_prices" else None)
        report = part if report is None else report.unionByName(part)
    return report


def fact_counts_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per generation type of the rebuilt fact."""
    return explore.fact_counts_by_type(_star(spark, source_dir).fact())


# ------------------------------------------------------------------ reports

def load_forecast_vs_actual(spark: SparkSession, source_dir: str, vintage: str = "all") -> DataFrame:
    """Daily mean load forecast beside daily mean actual load (every day, no display cap)."""
    return reports.load_forecast_vs_actual(_star(spark, source_dir, vintage=vintage).hour_sums())


def load_forecast_vs_actual_latest_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    """As load_forecast_vs_actual, from the newest forecast vintage only."""
    return load_forecast_vs_actual(spark, source_dir, vintage="latest")


def price_volatility_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily means of the stored daily and monthly volatility."""
    return reports.price_volatility_report(_star(spark, source_dir).hour_sums())


def _forecast_error(spark: SparkSession, source_dir: str, wind: bool, vintage: str = "all") -> DataFrame:
    star = _star(spark, source_dir, vintage=vintage)
    cfg = star.cfg
    stg = star.staging
    if wind:
        return reports.forecast_error(star.dim_datetime, stg.forecast(cfg.wind_forecast_series), stg.real_wind)
    return reports.forecast_error(star.dim_datetime, stg.forecast(cfg.solar_forecast_series), stg.real_solar)


def wind_forecast_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly percentage error of every wind forecast vintage."""
    return _forecast_error(spark, source_dir, wind=True)


def solar_forecast_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly percentage error of every solar forecast vintage."""
    return _forecast_error(spark, source_dir, wind=False)


def wind_forecast_error_latest_vintage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly wind forecast error from the newest vintage of each hour."""
    return _forecast_error(spark, source_dir, wind=True, vintage="latest")


def renewable_share_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wind plus solar as a share of load, every calendar hour."""
    star = _star(spark, source_dir)
    return reports.renewable_share_hourly(star.hour_sums(), star.dim_datetime)


def volatility_vs_renewables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily volatility beside daily renewable share."""
    return reports.volatility_vs_renewables(_star(spark, source_dir).hour_sums())


def volatility_vs_renewables_hour_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily volatility beside renewable share, every hour weighing the same."""
    return reports.volatility_vs_renewables_hour_weighted(_star(spark, source_dir).hour_sums())


def volatility_renewables_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation across days of price volatility and renewable share."""
    return reports.volatility_renewables_correlation(volatility_vs_renewables(spark, source_dir))


def volatility_renewables_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Straight-line fit of daily volatility in renewable share."""
    return reports.volatility_renewables_regression(volatility_vs_renewables(spark, source_dir))


# ------------------------------------------------------------------ market analytics

def _latest_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.latest_prices(_feeds(spark, source_dir).node_prices)


def daily_onpeak_offpeak_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean prices per market day, on-peak and off-peak, from the newest price versions."""
    f = _feeds(spark, source_dir)
    return market.daily_onpeak_offpeak_prices(market.latest_prices(f.node_prices), f.market_hours)


def dart_spread_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily day-ahead minus real-time spread per node."""
    f = _feeds(spark, source_dir)
    return market.dart_spread_daily(market.latest_prices(f.node_prices), f.market_hours)


def congestion_spread_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily distance of each node's day-ahead price from the hourly system mean."""
    f = _feeds(spark, source_dir)
    return market.congestion_spread_daily(market.latest_prices(f.node_prices), f.market_hours)


def top_price_nodes_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five nodes with the highest mean real-time price per market day."""
    f = _feeds(spark, source_dir)
    return market.top_price_nodes_daily(market.latest_prices(f.node_prices), f.market_hours)


def negative_price_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Node-hours with negative real-time prices per zone and month."""
    f = _feeds(spark, source_dir)
    nodes = dims.replay_scd1(f.market_objects, DEFAULT.price_node_type)
    return market.negative_price_hours(market.latest_prices(f.node_prices), nodes)


def approx_daily_price_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of real-time prices per market day."""
    f = _feeds(spark, source_dir)
    return market.approx_daily_price_percentiles(f.node_prices, f.market_hours)


def approx_distinct_nodes_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of priced nodes per market day."""
    f = _feeds(spark, source_dir)
    return market.approx_distinct_nodes_per_day(f.node_prices, f.market_hours)


def zone_hourly_load_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """One load value per zone and calendar hour, gaps as NULL."""
    f = _feeds(spark, source_dir)
    return market.zone_hourly_load_clean(f.zone_loads, f.market_hours)


def zone_daily_load_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily peak, mean and peak hour of load per zone."""
    f = _feeds(spark, source_dir)
    clean = market.zone_hourly_load_clean(f.zone_loads, f.market_hours)
    return market.zone_daily_load_profile(clean, f.market_hours)


def load_forecast_error_by_lead(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load forecast accuracy per zone and lead time."""
    f = _feeds(spark, source_dir)
    clean = market.zone_hourly_load_clean(f.zone_loads, f.market_hours)
    return market.load_forecast_error_by_lead(f.series_forecasts, clean)


def forecast_bias_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linear correction of the system zone's wind and solar forecasts."""
    stg = staging.build_staging(_feeds(spark, source_dir))
    return market.forecast_bias_fit(facts.latest_vintage(stg.load_forecast), stg.real_wind, stg.real_solar)


def net_load_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly system net load, actual and forecast, from staging."""
    stg = staging.build_staging(_feeds(spark, source_dir))
    return market.net_load_hourly(stg.times, stg.real_load, stg.real_wind, stg.real_solar,
                                  facts.latest_vintage(stg.load_forecast))


def net_load_ramp_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Steepest hourly rise and fall of actual system net load per market day."""
    return market.net_load_ramp_daily(net_load_hourly(spark, source_dir), _feeds(spark, source_dir).market_hours)


def zone_hourly_generation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly wind and solar output per zone from its resources."""
    f = _feeds(spark, source_dir)
    return market.zone_hourly_generation(f.gen_readings, f.market_objects)


def regional_load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily load per region, by the region each zone belonged to on that day."""
    f = _feeds(spark, source_dir)
    clean = market.zone_hourly_load_clean(f.zone_loads, f.market_hours)
    return regions.regional_load_history(clean, f.market_hours, dims.replay_scd2(f.market_objects, DEFAULT.load_zone_type))


def zone_load_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily load of each zone beside its temperature."""
    f = _feeds(spark, source_dir)
    clean = market.zone_hourly_load_clean(f.zone_loads, f.market_hours)
    return regions.zone_load_weather(clean, f.weather, f.market_hours)


def backtest_load_forecast_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load of the last 30 days beside what a model learned from earlier days expects."""
    f = _feeds(spark, source_dir)
    clean = market.zone_hourly_load_clean(f.zone_loads, f.market_hours)
    return load_model.backtest_load_forecast_model(clean, f.weather, f.market_hours)


def price_spike_days(spark: SparkSession, source_dir: str, multiple: float = 5) -> DataFrame:
    """Market days on which a node's real-time price exceeded a multiple of its trailing 30-day median."""
    return trading.price_spike_days(_latest_prices(spark, source_dir), _feeds(spark, source_dir).market_hours, multiple)


def storage_arbitrage_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best spread between buying and later selling, per node and market day."""
    return trading.storage_arbitrage_daily(_latest_prices(spark, source_dir), _feeds(spark, source_dir).market_hours)


def renewable_capture_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly price earned by wind and solar output, beside the plain mean price."""
    f = _feeds(spark, source_dir)
    return trading.renewable_capture_price(
        market.latest_prices(f.node_prices), f.market_hours, staging.zone_generation(f.gen_readings)
    )


def price_by_net_load(spark: SparkSession, source_dir: str, width: int = 5000) -> DataFrame:
    """Mean and spread of the system price per band of net load."""
    return trading.price_by_net_load(_latest_prices(spark, source_dir), net_load_hourly(spark, source_dir), width)


def price_restatements(spark: SparkSession, source_dir: str, delay_hours: int = 24) -> DataFrame:
    """Prices of each market day as first published, beside those known now."""
    f = _feeds(spark, source_dir)
    return trading.price_restatements(f.node_prices, f.market_hours, delay_hours)


def regional_load_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cost of each region's load at its own real-time prices."""
    f = _feeds(spark, source_dir)
    clean = market.zone_hourly_load_clean(f.zone_loads, f.market_hours)
    history = dims.replay_scd2(f.market_objects, DEFAULT.load_zone_type)
    nodes = dims.replay_scd1(f.market_objects, DEFAULT.price_node_type)
    return regions.regional_load_cost(clean, f.market_hours, history, market.latest_prices(f.node_prices), nodes)


def renewable_lulls(spark: SparkSession, source_dir: str, share: float = 20) -> DataFrame:
    """Spells in which forecast wind and solar output cover little of a zone's forecast load."""
    f = _feeds(spark, source_dir)
    return forecasts.renewable_lulls(f.series_forecasts, f.market_hours, share)


def backtest_price_forecast_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-ahead prices of the last 30 days beside what a model learned from earlier days expects."""
    f = _feeds(spark, source_dir)
    return forecasts.backtest_price_forecast_model(market.latest_prices(f.node_prices), f.series_forecasts, f.market_hours)


# ------------------------------------------------------------------ data quality

# Reporting window of the telemetry feeds (hour-ending labels, inclusive).
TELEMETRY_WINDOW = ("2023-11-01 01:00:00", "2024-05-01 00:00:00")


def price_node_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per node, calendar hours with a day-ahead price against the hours expected."""
    f = _feeds(spark, source_dir)
    return quality.price_node_coverage(f.node_prices, f.market_hours)


def gen_reading_gaps(spark: SparkSession, source_dir: str, window: tuple[str, str] = TELEMETRY_WINDOW) -> DataFrame:
    """Calendar hours in the window where the system zone reported no wind or solar."""
    f = _feeds(spark, source_dir)
    return quality.gen_reading_gaps(f.gen_readings, f.market_hours, *window)


def duplicate_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated keys and exact repeats in the price feed."""
    return quality.duplicate_source_rows(_feeds(spark, source_dir).node_prices)


def conflicting_object_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Object keys listed with conflicting attributes; written as a validation table."""
    df = quality.conflicting_object_keys(_feeds(spark, source_dir).market_objects)
    return _wh(spark).replace(df, "conflicting_object_keys")


def object_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Objects added, removed or changed between consecutive snapshots."""
    return quality.object_snapshot_changes(_feeds(spark, source_dir).market_objects)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late rows per feed and day."""
    f = _feeds(spark, source_dir)
    return quality.late_arrival_report(f.node_prices, f.gen_readings)


def source_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and repeats per column of every raw feed; written as source_null_profile."""
    f = _feeds(spark, source_dir)
    parts = [quality.null_profile(f.get(name), name) for name in STAR_FEEDS]
    profile = parts[0]
    for p in parts[1:]:
        profile = profile.unionByName(p)
    return _wh(spark).replace(profile, "source_null_profile")


def quarantine_bad_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine unloadable main-market prices; accepted rows go to staging."""
    f = _feeds(spark, source_dir)
    wh = _wh(spark)
    tagged = quality.quarantine_prices(f.node_prices, f.market_hours, f.market_objects).checkpoint(eager=True)
    wh.replace(tagged.where(F.col("reason").isNull()).drop("reason", "received_at"), "stg_prices")
    bad = tagged.where(F.col("reason").isNotNull()).drop("iso")
    return wh.replace(bad, "quarantined_prices")


# ------------------------------------------------------------------ loads and runs

def write_fact_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the fact, store it partitioned by generation type and read it back."""
    return load.write_fact_partitioned(_star(spark, source_dir).fact(), _wh(spark))


def nightly_elt_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild staging, dimensions, fact and the six reports; rows per generation type."""
    return nightly.nightly_elt_run(spark, source_dir)


def ingest_raw_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the time-series feed files with schema checks; rows loaded per feed."""
    return nightly.ingest_raw_feeds(spark, source_dir)
