"""Declared schemas of the raw feeds and of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Raw feeds, as delivered.  Times are market wall-clock labels without a zone.
FEED_DDL = {
    "market_hours": "datetime timestamp_ntz, marketday date, onpeak boolean, offpeak boolean, "
    "wepeak boolean, wdpeak boolean, iso string",
    "series_catalog": "datatypeid bigint, datatype_name string, seriesname string, description string",
    "market_objects": "objectid bigint, objectname string, objecttype string, zone string, iso string, as_of date",
    "node_prices": "objectid bigint, datetime timestamp_ntz, dalmp decimal(18,4), rtlmp decimal(18,4), "
    "iso string, received_at timestamp_ntz",
    "zone_loads": "objectid bigint, datetime timestamp_ntz, rtload decimal(18,4)",
    "series_forecasts": "objectid bigint, datatypeid bigint, datetime timestamp_ntz, value decimal(18,4), "
    "publishdate timestamp_ntz",
    "gen_readings": "objectid bigint, datatypeid bigint, datetime timestamp_ntz, value decimal(18,4), "
    "received_at timestamp_ntz",
    "weather": "objectid bigint, datetime timestamp_ntz, temperature decimal(18,4)",
}

# Feeds that the star schema is built from or described by.
STAR_FEEDS = ("market_hours", "series_catalog", "market_objects", "node_prices", "zone_loads", "series_forecasts",
              "gen_readings")

TIME_SERIES_FEEDS = ("node_prices", "zone_loads", "series_forecasts", "gen_readings")

MEASURE = T.DecimalType(10, 2)
MEASURE_COLUMNS = (
    "dalmp",
    "rtlmp",
    "daily_dalmp_stddev",
    "monthly_dalmp_stddev",
    "load_forecast",
    "net_load_forecast",
    "rt_load",
    "wind_gen_forecast",
    "wind_gen_real",
    "solar_gen_forecast",
    "solar_gen_real",
    "net_load_rt",
)

DIM_DDL = {
    "dim_datetime": "id bigint, datetime timestamp_ntz, marketday date, hour int, day int, month int, year int, "
    "onpeak boolean, offpeak boolean, wepeak boolean, wdpeak boolean",
    "dim_price_nodes": "id bigint, objectid bigint, objectname string, zone string",
    "dim_load_zone": "id bigint, objectid bigint, objectname string, zone string, valid_from date, "
    "valid_to date, is_current boolean",
    "dim_generation_type": "id bigint, generation_type string",
}

FACT_KEYS = ("id", "datetime_id", "price_nodes_id", "load_zone_id", "generation_type_id")
FACT_DDL = ", ".join([f"{k} bigint" for k in FACT_KEYS] + [f"{m} decimal(10,2)" for m in MEASURE_COLUMNS])


def struct(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType."""
    return T.StructType.fromDDL(ddl)


def typed(df: DataFrame, ddl: str) -> DataFrame:
    """The declared columns of ``df``, in the declared order and types."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in struct(ddl).fields])


def fields(ddl: str) -> list[str]:
    return [f.name for f in struct(ddl).fields]
