"""gridlens: electricity-market ELT and analytics on Spark.

The package stages raw market feeds (nodal prices, zone load, forecasts and
generation telemetry), keeps a star schema with slowly changing dimensions,
loads a price fact and produces reports on forecast accuracy, price volatility
and the share of load met by wind and solar.  Every operator is a function
from DataFrames to a DataFrame built from Spark's own expressions.
"""

from gridlens.config import MarketConfig

__all__ = ["MarketConfig"]
