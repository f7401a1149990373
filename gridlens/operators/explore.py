"""Exploration queries: series search, object lists, previews and counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.config import DEFAULT, MarketConfig
from gridlens.operators.staging import newest_snapshot


def list_load_zones(objects: DataFrame, cfg: MarketConfig = DEFAULT) -> DataFrame:
    """Load zone objects of the newest snapshot, repeats included."""
    return newest_snapshot(objects).where(F.col("objecttype") == cfg.load_zone_type).select("objectid", "objectname")


def contains_any(column: str, terms: Sequence[str]):
    """True when the text contains any term, ignoring case; NULL text never matches."""
    lowered = F.lower(F.col(column))
    cond = F.lit(False)
    for t in terms:
        cond = cond | F.coalesce(lowered.contains(t.lower()), F.lit(False))
    return cond


def search_data_types(catalog: DataFrame, terms: Sequence[str] = ("load", "wind", "solar")) -> DataFrame:
    """Distinct (datatypeid, datatype_name) whose name mentions a term, by name."""
    return (
        catalog.where(contains_any("datatype_name", terms))
        .select("datatypeid", "datatype_name")
        .distinct()
        .orderBy(F.asc_nulls_last("datatype_name"), "datatypeid")
    )


def search_series(catalog: DataFrame, term: str = "forecast") -> DataFrame:
    """Catalog rows whose series name mentions ``term``; repeats stay."""
    return catalog.where(contains_any("seriesname", [term])).select("datatypeid", "seriesname", "description")


def forecast_series_inventory(forecasts: DataFrame) -> DataFrame:
    """Which series each object has forecasts for."""
    return forecasts.select("datatypeid", "objectid").distinct()


def preview_table(df: DataFrame, n: int = 50) -> DataFrame:
    """Any ``n`` rows of a table, for inspection."""
    return df.limit(n)


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full ascending sort with NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def first_n(df: DataFrame, keys: Sequence[str], n: int | None) -> DataFrame:
    """The first ``n`` rows in ascending key order (all rows when ``n`` is None)."""
    ordered = sort_rows(df, keys)
    return ordered if n is None else ordered.limit(n)


def fact_counts_by_type(fact: DataFrame) -> DataFrame:
    """Rows per generation type, the load's completion check."""
    return fact.groupBy("generation_type_id").agg(F.count(F.lit(1)).alias("rows"))
