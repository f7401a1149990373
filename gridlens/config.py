"""Market-specific settings, kept in one place so operators stay generic."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class MarketConfig:
    """Codes and ids that identify one market inside multi-market feeds.

    The defaults describe the main market the jobs were written for.
    """

    # Market code used by the price feed for the main market.
    price_iso: str = "E"
    # Market code used by the calendar and the object list.
    market_iso: str = "ERCOT"
    # objectid of the system-wide load zone.
    zone_objectid: int = 10000712973
    # Forecast series ids: load, wind, solar.
    load_forecast_series: int = 19060
    wind_forecast_series: int = 9285
    solar_forecast_series: int = 662
    # Actual generation series ids: wind, solar.
    wind_actual_series: int = 16
    solar_actual_series: int = 650
    # generation_type_id of the three fact slices and their labels.
    wind_type_id: int = 135688
    solar_type_id: int = 135689
    load_type_id: int = 135690
    # Object types used by the dimensions.
    price_node_type: str = "price_node"
    load_zone_type: str = "load_zone"
    resource_type: str = "resource"
    # Display caps of the daily and hourly charts (None lifts them).
    daily_cap: int | None = 200
    hourly_cap: int | None = 800

    @property
    def forecast_series(self) -> tuple[int, int, int]:
        return (self.load_forecast_series, self.wind_forecast_series, self.solar_forecast_series)

    @property
    def generation_type_rows(self) -> list[tuple[int, str]]:
        """Seed rows of the generation type dimension, keyed by the fact's ids."""
        return [(self.wind_type_id, "Wind"), (self.solar_type_id, "Solar"), (self.load_type_id, "Load")]


DEFAULT = MarketConfig()
