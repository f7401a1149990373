"""Build the star schema from raw feeds: staging, dimensions and fact slices.

``StarBuild`` wires the operators together once per run.  Dimensions are
stored as soon as they are built, because every slice and report joins them:
their ids must not be recomputed, the lineage of the fact stays short, and Spark
knows their size when it plans the joins.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.config import DEFAULT, MarketConfig
from gridlens.operators import dimensions as dims
from gridlens.operators import facts, reports
from gridlens.operators.staging import Staging, build_staging
from gridlens.schemas import DIM_DDL, typed
from gridlens.sources.feeds import Feeds
from gridlens.sources.warehouse import Warehouse, stored


class StarBuild:
    """Staging, dimensions and fact of one run over one set of feeds.

    ``vintage="latest"`` builds the fact from the newest forecast vintage of
    each hour only; the default keeps every vintage.  With a ``warehouse`` the
    dimensions are written as tables there.
    """

    def __init__(self, spark: SparkSession, feeds: Feeds, cfg: MarketConfig = DEFAULT,
                 vintage: str = "all", warehouse: Warehouse | None = None):
        self.spark = spark
        self.feeds = feeds
        self.cfg = cfg
        self.vintage = vintage
        self.warehouse = warehouse

    # ---------------------------------------------------------- staging
    @cached_property
    def staging(self) -> Staging:
        stg = build_staging(self.feeds, self.cfg)
        if self.vintage == "latest":
            stg.load_forecast = facts.latest_vintage(stg.load_forecast)
        return stg

    # ---------------------------------------------------------- dimensions
    def _materialise(self, df: DataFrame, name: str) -> DataFrame:
        """Compute a dimension once for this run and store it with its declared types.

        With a warehouse it becomes a table there, otherwise a file of this run.
        """
        df = typed(df, DIM_DDL[name])
        return stored(df) if self.warehouse is None else self.warehouse.replace(df, name)

    @cached_property
    def dim_datetime(self) -> DataFrame:
        return self._materialise(dims.build_dim_datetime(self.staging.times), "dim_datetime")

    @cached_property
    def dim_price_nodes(self) -> DataFrame:
        objects = self.feeds.market_objects
        return self._materialise(dims.replay_scd1(objects, self.cfg.price_node_type), "dim_price_nodes")

    @cached_property
    def dim_load_zone(self) -> DataFrame:
        objects = self.feeds.market_objects
        return self._materialise(dims.replay_scd2(objects, self.cfg.load_zone_type), "dim_load_zone")

    @cached_property
    def dim_generation_type(self) -> DataFrame:
        return self._materialise(dims.dim_generation_type(self.spark, self.cfg), "dim_generation_type")

    def dimensions(self) -> facts.Dimensions:
        return facts.Dimensions(self.dim_datetime, self.dim_price_nodes, self.dim_load_zone,
                                self.dim_generation_type)

    # ---------------------------------------------------------- fact
    @cached_property
    def resolved(self) -> DataFrame:
        return facts.resolve_price_keys(self.staging.prices, self.dim_datetime, self.dim_price_nodes)

    @cached_property
    def zoned(self) -> DataFrame:
        return facts.attach_current_zone(self.resolved, self.dim_load_zone, self.cfg)

    @cached_property
    def context(self) -> DataFrame:
        """Hour context of all slices; bounded by calendar hours times vintages."""
        return stored(facts.fact_context(self.dim_datetime, self.staging, self.cfg))

    @property
    def load_context(self) -> DataFrame:
        return self.context.where(F.col("generation_type_id") == self.cfg.load_type_id).select(
            "datetime", *facts.CONTEXT_COLUMNS
        )

    @cached_property
    def price_hours(self) -> DataFrame:
        """The prices reduced to one row per calendar row."""
        return stored(facts.price_hours(self.zoned))

    @cached_property
    def moments(self) -> DataFrame:
        """Daily moments of the day-ahead price, from which both volatilities follow."""
        return stored(facts.daily_moments(self.price_hours, self.load_context))

    def hour_sums(self) -> DataFrame:
        """What the reports need of the fact, summed per calendar row without building it."""
        return reports.hour_sums(self.price_hours, self.context, self.moments, self.cfg)

    def rows(self, types: list[int] | None = None, hours: DataFrame | None = None) -> DataFrame:
        """Unrounded combined rows of the given slices (all by default), of all hours or the given ``datetime_id``."""
        zoned = self.zoned if hours is None else self.zoned.join(hours, "datetime_id", "left_semi")
        ctx = self.context
        if types is not None:
            ctx = ctx.where(F.col("generation_type_id").isin(*types))
        with_load = types is None or self.cfg.load_type_id in types
        return facts.combined_rows(zoned, ctx, self.moments if with_load else None, self.cfg)

    @property
    def slice_types(self) -> list[int]:
        """Slices in load order: load, wind, solar."""
        return [self.cfg.load_type_id, self.cfg.wind_type_id, self.cfg.solar_type_id]

    def slice_fact_rows(self, type_id: int) -> DataFrame:
        """One slice in the fact's layout, rounded, without ids."""
        return facts.fact_rows(self.rows([type_id]))

    def fact(self, hours: DataFrame | None = None) -> DataFrame:
        """The fact, whole or of the given hours: all slices from one pass over the prices, with distinct ids."""
        return facts.with_fact_ids(facts.fact_rows(self.rows(hours=hours)))

    def load_slice(self) -> DataFrame:
        return facts.rounded(self.rows([self.cfg.load_type_id]), facts.LOAD_MEASURES, ["datetime", "objectid"])

    def wind_slice(self) -> DataFrame:
        return facts.rounded(self.rows([self.cfg.wind_type_id]), facts.WIND_MEASURES, ["datetime", "objectid"])

    def solar_slice(self) -> DataFrame:
        return facts.rounded(self.rows([self.cfg.solar_type_id]), facts.SOLAR_MEASURES, ["datetime", "objectid"])

    def ambiguous_object_keys(self) -> DataFrame:
        """Keys skipped by the dimension merges, per snapshot and object type."""
        objects = self.feeds.market_objects
        return dims.ambiguous_keys(objects, self.cfg.price_node_type).unionByName(
            dims.ambiguous_keys(objects, self.cfg.load_zone_type)
        )


def current_as_of(objects: DataFrame):
    """The newest snapshot date, as a one-value column for merges."""
    return objects.agg(F.max("as_of")).first()[0]
