"""Trades: de-duplication, validity, taker side and per-bucket aggregates.

Aggregates are plain ``groupBy`` over ``(market, symbol, bucket)`` with
partial aggregation on the map side, so a busy symbol is spread over its
many buckets and pre-combined before the shuffle.  First and last prices
use ``min_by``/``max_by`` over an explicit order (time, numeric id, null ids
last), never arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.time import DAY_MS, HOUR_MS, MINUTE_MS, floor_to, instant, utc_date

TRADE_KEY = ["market", "symbol"]
TRADE_CONTEXT_VERSION = "aggtrade_1m_v2_from_id"
CLEAN_TRADE_COLUMNS = ["market", "symbol", "id", "timestamp", "price", "amount", "taker_side", "notional"]


def taker_side(side, is_maker) -> Column:
    """An explicit buy or sell wins; otherwise sell when the buyer is maker; otherwise buy."""
    s = F.col(side) if isinstance(side, str) else side
    m = F.col(is_maker) if isinstance(is_maker, str) else is_maker
    return (F.when(s.isin("buy", "sell"), s).when(F.coalesce(m, F.lit(False)), F.lit("sell"))
            .otherwise(F.lit("buy")))


def distinct_trades(trades: DataFrame) -> DataFrame:
    """One row per trade: keyed by id within the symbol, or by (timestamp,
    price, amount, side) when the id is missing.  Rows under one key are
    copies, so any may stay; ``dropDuplicates`` is an aggregate and combines
    copies on the map side."""
    no_id = F.col("id").isNull()
    keyed = trades.withColumns({
        "_k_ts": F.when(no_id, F.col("timestamp")), "_k_price": F.when(no_id, F.col("price")),
        "_k_amount": F.when(no_id, F.col("amount")), "_k_side": F.when(no_id, F.col("side"))})
    return keyed.dropDuplicates(TRADE_KEY + ["id", "_k_ts", "_k_price", "_k_amount", "_k_side"]).drop(
        "_k_ts", "_k_price", "_k_amount", "_k_side")


def valid_trades(trades: DataFrame) -> DataFrame:
    """Keep ``price > 0`` and ``amount > 0``; NaN fails both."""
    return trades.where((F.nanvl("price", F.lit(None).cast("double")) > 0)
                        & (F.nanvl("amount", F.lit(None).cast("double")) > 0))


def clean_trades(trades: DataFrame) -> DataFrame:
    """Distinct, valid trades with taker side and notional."""
    v = valid_trades(distinct_trades(trades))
    return v.select("market", "symbol", "id", "timestamp", "price", "amount",
                    taker_side("side", F.col("info.m")).alias("taker_side"),
                    (F.col("price") * F.col("amount")).alias("notional"))


def raw_trade_counts(trades: DataFrame) -> DataFrame:
    """Landed trade records per symbol, invalid ones included."""
    return trades.groupBy(*TRADE_KEY).agg(F.count(F.lit(1)).alias("raw_rows"))


def trade_order() -> Column:
    """Time, then numeric id with null ids last, then price and amount to settle ties."""
    idn = F.col("id").try_cast("decimal(38,0)")
    return F.struct(F.col("timestamp"), idn.isNull().alias("_no_id"), idn.alias("_id"),
                    F.col("price"), F.col("amount"))


def trade_context(clean: DataFrame, step_ms: int = MINUTE_MS, timeframe: str = "1m") -> DataFrame:
    """Per symbol and bucket with trades: count, volume, notional, VWAP,
    first and last price and taker flow."""
    order = trade_order()
    buy = F.col("taker_side") == "buy"
    g = clean.withColumn("_bucket", floor_to("timestamp", step_ms)).groupBy(*TRADE_KEY, "_bucket").agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("amount").alias("trade_volume"),
        F.sum("notional").alias("trade_notional"),
        F.min_by("price", order).alias("trade_first_price"),
        F.max_by("price", order).alias("trade_last_price"),
        F.sum(F.when(buy, F.col("amount")).otherwise(0.0)).alias("taker_buy_volume"),
        F.sum(F.when(~buy, F.col("amount")).otherwise(0.0)).alias("taker_sell_volume"),
        F.sum(F.when(buy, F.col("notional")).otherwise(0.0)).alias("taker_buy_notional"),
        F.sum(F.when(~buy, F.col("notional")).otherwise(0.0)).alias("taker_sell_notional"))
    imbalance = F.coalesce(F.try_divide(F.col("taker_buy_volume") - F.col("taker_sell_volume"),
                                        F.col("trade_volume")), F.lit(0.0))
    return g.select(
        *TRADE_KEY, F.lit(timeframe).alias("timeframe"), F.col("_bucket").alias("timestamp"),
        instant("_bucket").alias("datetime_utc"), F.lit(TRADE_CONTEXT_VERSION).alias("context_schema_version"),
        "trade_count", "trade_volume", "trade_notional",
        F.try_divide(F.col("trade_notional"), F.col("trade_volume")).alias("trade_vwap"),
        "trade_first_price", "trade_last_price", "taker_buy_volume", "taker_sell_volume",
        "taker_buy_notional", "taker_sell_notional", imbalance.alias("taker_volume_imbalance"))


def bars_from_trades(clean: DataFrame, step: str = "1h") -> DataFrame:
    """OHLCV bars per symbol and bucket of ``step`` (1m, 5m, 1h) from clean trades."""
    step_ms = {"1m": MINUTE_MS, "5m": 5 * MINUTE_MS, "1h": HOUR_MS, "1d": DAY_MS}[step]
    order = trade_order()
    g = clean.withColumn("_bucket", floor_to("timestamp", step_ms)).groupBy(*TRADE_KEY, "_bucket").agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum("amount").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"))
    return g.select(*TRADE_KEY, F.lit(step).alias("timeframe"), F.col("_bucket").alias("timestamp"),
                    "open", "high", "low", "close", "volume", "trade_count")


def trade_collection_stats(trades: DataFrame, late_after_ms: int = 48 * HOUR_MS) -> DataFrame:
    """Per symbol and UTC day of the trade time: raw records, distinct
    trades, valid trades, minutes with trades and records landed more than
    48 h after the day ended."""
    day = utc_date("timestamp")
    day_end = (floor_to("timestamp", DAY_MS) + F.lit(DAY_MS))
    late = F.unix_millis("landed_at") > day_end + F.lit(late_after_ms)
    raw = trades.withColumn("day", day).groupBy(*TRADE_KEY, "day").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(late).alias("late_rows"))
    dist = distinct_trades(trades)
    n_dist = dist.withColumn("day", day).groupBy(*TRADE_KEY, "day").agg(F.count(F.lit(1)).alias("distinct_trades"))
    valid = valid_trades(dist).withColumn("day", day).groupBy(*TRADE_KEY, "day").agg(
        F.count(F.lit(1)).alias("valid_trades"),
        F.count_distinct(floor_to("timestamp", MINUTE_MS)).alias("minutes"))
    out = raw.join(n_dist, TRADE_KEY + ["day"], "left").join(valid, TRADE_KEY + ["day"], "left")
    return out.select(*TRADE_KEY, "day", "raw_rows",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("distinct_trades", "valid_trades",
                                                                                  "minutes")],
                      "late_rows")
