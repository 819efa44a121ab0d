"""marketframe: market time-series research jobs as Spark DataFrame operators.

The package cleans landed exchange data (bars, trades, mark prices, funding,
open interest, websocket messages), builds features, triple-barrier labels and
model datasets, trains direction models and evaluates model signals
against risk policies.  Every operator is a function from DataFrames to a
DataFrame and works on any number of series at once; the series key is
``(market, symbol, timeframe)``.
"""

SERIES_KEY = ("market", "symbol", "timeframe")

__all__ = ["SERIES_KEY"]
