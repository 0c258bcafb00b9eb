"""feedframe: text and market-data feed processing on Spark DataFrames.

Word counting with line and match metrics, per-exchange quote totals and
market reports, validation and flattening of nested candle JSON, and a
watched-folder stream that writes flat candles per 30-second arrival window.
Every operator is a function over DataFrames made of built-in Spark
expressions, so Catalyst plans it and it scales with the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
