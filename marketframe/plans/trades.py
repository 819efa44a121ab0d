"""Trade jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.time import utc_date
from marketframe.operators import trades as ops
from marketframe.session import work_path
from marketframe.sources import store
from marketframe.sources.tables import read_table

TRADE_PROCESSOR = "aggtrade_context"


def load_clean_trades(spark: SparkSession, root: str) -> DataFrame:
    return ops.clean_trades(read_table(spark, root, "agg_trades"))


def clean_trades(spark: SparkSession, root: str) -> DataFrame:
    """Distinct, valid trades with taker side and notional."""
    return load_clean_trades(spark, root)


def raw_trade_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landed trade records per symbol, invalid ones included."""
    return ops.raw_trade_counts(read_table(spark, root, "agg_trades"))


def trade_context(spark: SparkSession, root: str) -> DataFrame:
    """The trade-context job: per-minute trade flow, written by symbol and
    month, verified, with markers carrying the raw trade total."""
    raw = read_table(spark, root, "agg_trades")
    ctx = ops.trade_context(ops.clean_trades(raw)).withColumn(
        "month", F.date_format(utc_date("timestamp"), "yyyy-MM"))
    path = work_path(spark, "trade_context")
    pub = store.publish(ctx, f"{path}/data", ["symbol", "month"], required=["timestamp", "trade_count"],
                        version_col="context_schema_version", version=ops.TRADE_CONTEXT_VERSION)
    markers = (pub.data.groupBy("market", "symbol").agg(F.count(F.lit(1)).alias("rows"),
                                                       F.sum("trade_count").alias("valid_trades"))
               .join(ops.raw_trade_counts(raw), ["market", "symbol"], "left")
               .withColumns({"processor": F.lit(TRADE_PROCESSOR),
                             "schema_version": F.lit(ops.TRADE_CONTEXT_VERSION)}))
    store.append_manifest(markers, f"{path}/_manifest")
    return pub.data.drop("month")


def bars_from_trades(spark: SparkSession, root: str, step: str = "1h") -> DataFrame:
    """Hourly OHLCV bars built from clean trades."""
    return ops.bars_from_trades(load_clean_trades(spark, root), step)


def trade_collection_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and UTC day: raw, distinct and valid trades, minutes, late rows."""
    return ops.trade_collection_stats(read_table(spark, root, "agg_trades"))


DISTINCT_TRADES_SQL = r"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY market, symbol, id,
      CASE WHEN id IS NULL THEN "timestamp" END, CASE WHEN id IS NULL THEN price END,
      CASE WHEN id IS NULL THEN amount END, CASE WHEN id IS NULL THEN side END) AS rn
  FROM agg_trades
) WHERE rn = 1
"""

CLEAN_TRADES_SQL = r"""
SELECT market, symbol, id, "timestamp", price, amount,
       CASE WHEN side IN ('buy', 'sell') THEN side WHEN coalesce(info.m, false) THEN 'sell' ELSE 'buy' END AS taker_side,
       price * amount AS notional
FROM (""" + DISTINCT_TRADES_SQL + r""")
WHERE lower(CAST(price AS VARCHAR)) NOT LIKE '%nan%' AND lower(CAST(amount AS VARCHAR)) NOT LIKE '%nan%'
  AND price > 0 AND amount > 0
"""

TRADE_CONTEXT_SQL = r"""
WITH t AS (SELECT *, TRY_CAST(id AS DECIMAL(38,0)) AS idn, "timestamp" - ("timestamp" % 60000) AS b
           FROM (""" + CLEAN_TRADES_SQL + r"""))
SELECT market, symbol, '1m' AS timeframe, b AS "timestamp", make_timestamp(b * 1000) AS datetime_utc,
       'aggtrade_1m_v2_from_id' AS context_schema_version,
       count(*) AS trade_count, sum(amount) AS trade_volume, sum(notional) AS trade_notional,
       sum(notional) / sum(amount) AS trade_vwap,
       arg_min(price, ("timestamp", idn IS NULL, idn, price, amount)) AS trade_first_price,
       arg_max(price, ("timestamp", idn IS NULL, idn, price, amount)) AS trade_last_price,
       sum(CASE WHEN taker_side = 'buy' THEN amount ELSE 0 END) AS taker_buy_volume,
       sum(CASE WHEN taker_side <> 'buy' THEN amount ELSE 0 END) AS taker_sell_volume,
       sum(CASE WHEN taker_side = 'buy' THEN notional ELSE 0 END) AS taker_buy_notional,
       sum(CASE WHEN taker_side <> 'buy' THEN notional ELSE 0 END) AS taker_sell_notional,
       coalesce((sum(CASE WHEN taker_side = 'buy' THEN amount ELSE 0 END)
                 - sum(CASE WHEN taker_side <> 'buy' THEN amount ELSE 0 END)) / nullif(sum(amount), 0), 0) AS taker_volume_imbalance
FROM t GROUP BY market, symbol, b
"""

BARS_FROM_TRADES_SQL = r"""
WITH t AS (SELECT *, TRY_CAST(id AS DECIMAL(38,0)) AS idn, "timestamp" - ("timestamp" % 3600000) AS b
           FROM (""" + CLEAN_TRADES_SQL + r"""))
SELECT market, symbol, '1h' AS timeframe, b AS "timestamp",
       arg_min(price, ("timestamp", idn IS NULL, idn, price, amount)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, ("timestamp", idn IS NULL, idn, price, amount)) AS close, sum(amount) AS volume,
       count(*) AS trade_count
FROM t GROUP BY market, symbol, b
"""

TRADE_COLLECTION_STATS_SQL = r"""
WITH r AS (
  SELECT market, symbol, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, count(*) AS raw_rows,
         count(*) FILTER (WHERE epoch_ms(landed_at) > "timestamp" - ("timestamp" % 86400000) + 86400000 + 172800000) AS late_rows
  FROM agg_trades GROUP BY ALL
), d AS (
  SELECT market, symbol, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, count(*) AS distinct_trades
  FROM (""" + DISTINCT_TRADES_SQL + r""") GROUP BY ALL
), v AS (
  SELECT market, symbol, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, count(*) AS valid_trades,
         count(DISTINCT "timestamp" - ("timestamp" % 60000)) AS minutes
  FROM (""" + CLEAN_TRADES_SQL + r""") GROUP BY ALL
)
SELECT r.market, r.symbol, r.day, r.raw_rows, coalesce(d.distinct_trades, 0) AS distinct_trades,
       coalesce(v.valid_trades, 0) AS valid_trades, coalesce(v.minutes, 0) AS minutes, r.late_rows
FROM r LEFT JOIN d USING (market, symbol, day) LEFT JOIN v USING (market, symbol, day)
"""


RAW_TRADE_COUNTS_SQL = r"""
SELECT market, symbol, count(*) AS raw_rows FROM agg_trades GROUP BY ALL
"""
