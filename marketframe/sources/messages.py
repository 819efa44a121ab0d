"""Bars as message-bus records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_FIELDS = ["timestamp", "open", "high", "low", "close", "volume", "run_id", "symbol", "market", "timeframe"]


def bar_messages(bars: DataFrame) -> DataFrame:
    """One keyless UTF-8 JSON message per bar (``key`` null, ``value`` JSON)
    in the shape ``df.write.format("kafka")`` expects."""
    return bars.select(F.lit(None).cast("binary").alias("key"),
                       F.to_json(F.struct(*MESSAGE_FIELDS)).alias("value"))
