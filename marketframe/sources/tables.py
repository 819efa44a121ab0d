"""Landed market tables, always read with a declared schema.

Each table lives as ``<root>/<name>.parquet``.  Declaring the schema keeps the
column types stable whatever the files hold and lets Spark push filters and
column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, B, TS, I = (T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(),
                     T.TimestampType(), T.IntegerType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "bars_raw": _schema(
        ("market", S), ("symbol", S), ("timeframe", S), ("run_id", S), ("timestamp", L),
        ("open", S), ("high", S), ("low", S), ("close", S), ("volume", S), ("landed_at", TS)),
    "agg_trades": _schema(
        ("market", S), ("symbol", S), ("id", S), ("timestamp", L), ("price", D), ("amount", D),
        ("side", S), ("info", T.StructType([T.StructField("m", B, True)])), ("landed_at", TS)),
    "mark_klines": _schema(
        ("market", S), ("symbol", S), ("timeframe", S), ("kline", T.ArrayType(D, True))),
    "funding_rates": _schema(
        ("market", S), ("symbol", S), ("timestamp", L), ("funding_rate", S)),
    "open_interest": _schema(
        ("market", S), ("symbol", S), ("timestamp", L), ("open_interest_amount", S),
        ("open_interest_value", S)),
    "market_messages": _schema(("received_at", TS), ("stream", S), ("value", S)),
    "model_signals": _schema(
        ("signal_id", L), ("model_run", S), ("market", S), ("symbol", S), ("timeframe", S),
        ("timestamp", L), ("scored_at", TS), ("pred_action", S), ("pred_confidence", D),
        ("prob_no_trade", D), ("prob_long", D), ("prob_short", D)),
    "risk_policies": _schema(
        ("policy_id", S), ("preset", S), ("take_profit_r", D), ("min_confidence", D),
        ("risk_per_trade", D), ("slippage_bps", D), ("min_interval_minutes", L),
        ("max_entries_per_day", L), ("max_consecutive_losses", L), ("daily_loss_limit", D),
        ("hard_daily_loss_limit", D), ("weekly_loss_limit", D), ("balance", D), ("leverage", D),
        ("max_margin_pct", D), ("liquidation_distance", D), ("liquidation_buffer", D)),
    "run_markers": _schema(
        ("run_id", S), ("processor", S), ("market", S), ("symbol", S), ("timeframe", S),
        ("range_start", TS), ("range_end", TS), ("schema_version", S), ("rows", L),
        ("boundary_context_rows", I), ("boundary_context_status", S),
        ("files", T.ArrayType(S, True)), ("saved_at", TS)),
    "backfill_requests": _schema(
        ("request_id", L), ("market", S), ("symbol", S), ("timeframe", S),
        ("start_date", T.DateType()), ("end_date", T.DateType()), ("processor", S),
        ("chunk_days", I), ("requested_at", TS)),
}

# Whole months of bars and signals, for replaying models and accounts.
RAW_SCHEMAS |= {"replay_bars": RAW_SCHEMAS["bars_raw"], "replay_signals": RAW_SCHEMAS["model_signals"]}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(root, name))
