"""Label jobs: the published triple-barrier store, its wide view and
checks, parameter sweeps, outcome rates and model-free label backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe import SERIES_KEY
from marketframe.operators import labels as ops
from marketframe.operators import trades_r as bt
from marketframe.operators.blocking import owned, series_window, with_row_margin
from marketframe.plans.bars import CLEAN_BARS_SQL, load_clean_bars
from marketframe.session import reuse, work_path
from marketframe.sources import store

K = list(SERIES_KEY)
LABEL_COLUMNS = ["market", "symbol", "timeframe", "timestamp", "side", "take_profit_r", "close", "entry_timestamp",
                 "entry_price", "outcome", "return_r_gross", "return_r_net", "holding_minutes"]
LABEL_PARTITIONS = ["market", "symbol", "timeframe", "stop_distance_pct", "max_holding_minutes"]
LABEL_PROCESSOR = "spark_triple_barrier"
LABEL_SCHEMA_VERSION = "triple_barrier_v2_next_bar_open"


def publish_labels(bars: DataFrame, path: str, spec: ops.BarrierSpec = ops.BarrierSpec()) -> store.Published:
    """Label, write the store partitioned by series, stop and hold, read it
    back and verify, then record a marker per series with the rows dropped
    for an incomplete horizon."""
    spec.validate()
    frame = reuse(ops.barrier_frame(bars, spec.hold_minutes, [spec.stop], spec.targets, spec.cost_bps))
    long = ops.labels_long(frame.where("label_horizon_complete"), spec.targets).withColumn(
        "label_schema_version", F.lit(LABEL_SCHEMA_VERSION))
    pub = store.publish(long, f"{path}/data", LABEL_PARTITIONS,
                        required=["timestamp", "entry_timestamp", "entry_price", "outcome", "return_r_net"],
                        version_col="label_schema_version", version=LABEL_SCHEMA_VERSION)
    dropped = ops.horizon_drop_counts(frame)
    markers = (pub.data.groupBy(*K).agg(F.count(F.lit(1)).alias("rows"))
               .join(dropped, K, "left")
               .withColumns({"processor": F.lit(LABEL_PROCESSOR), "schema_version": F.lit(LABEL_SCHEMA_VERSION),
                             "stop_distance_pct": F.lit(spec.stop),
                             "max_holding_minutes": F.lit(spec.hold_minutes).cast("bigint")}))
    store.append_manifest(markers, f"{path}/_manifest")
    return pub


def default_labels(spark: SparkSession, root: str) -> DataFrame:
    """Default labels (stop 0.005, targets 1, 1.5, 3, hold 240 min, 10 bps) of the clean bars."""
    return ops.triple_barrier_labels(load_clean_bars(spark, root))


def triple_barrier_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labelling job: published long labels as read back."""
    pub = publish_labels(load_clean_bars(spark, root), work_path(spark, "labels"))
    return pub.data.select(*LABEL_COLUMNS)


def label_cases_wide(spark: SparkSession, root: str) -> DataFrame:
    """Wide labels: one row per signal bar, four columns per case."""
    return ops.labels_wide(ops.barrier_signals(load_clean_bars(spark, root)))


def label_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Labels over stops 0.003, 0.005, 0.01 and holds 60, 240 minutes."""
    return ops.label_sweep(load_clean_bars(spark, root))


def label_outcome_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per series and case: labels, outcome rates and mean net R."""
    return ops.label_outcome_rates(default_labels(spark, root))


def next_bar_timestamps(bars: DataFrame) -> DataFrame:
    blocked = with_row_margin(bars.select(*K, "timestamp"), K, after=1)
    return owned(blocked.withColumn("_next_ts", F.lead("timestamp").over(series_window(K))))


def store_contract(wide: DataFrame, bars: DataFrame, targets=ops.BarrierSpec().targets) -> DataFrame:
    """Check a wide label store per series before downstream use: rows,
    rows with missing required values, non-positive stops, and rows whose
    entry is not the next clean bar, whose rule is not next-bar-open, or
    whose horizon is not complete."""
    required = [F.col(c) for c in ("timestamp", "entry_timestamp", "entry_price")]
    for name in ops.case_names(targets):
        required += [F.col(f"{name}_outcome"), F.col(f"{name}_return_r_net")]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | c.isNull()
    nxt = next_bar_timestamps(bars)
    j = wide.join(nxt.select(*K, "timestamp", "_next_ts"), K + ["timestamp"], "left")
    bad_entry = (F.col("_next_ts").isNull() | (F.col("entry_timestamp") != F.col("_next_ts"))
                 | (F.coalesce(F.col("entry_rule"), F.lit("")) != ops.ENTRY_RULE)
                 | ~F.coalesce(F.col("label_horizon_complete"), F.lit(False)))
    out = j.groupBy(*K).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_null).alias("null_required"),
        F.count_if(~F.coalesce(F.col("stop_distance_pct") > 0, F.lit(False))).alias("bad_stop"),
        F.count_if(bad_entry).alias("bad_entry"))
    ok = (F.col("rows") > 0) & (F.col("null_required") == 0) & (F.col("bad_stop") == 0) & (F.col("bad_entry") == 0)
    return out.withColumn("ok", ok)


def store_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Validate the wide label store per series."""
    bars = load_clean_bars(spark, root)
    return store_contract(ops.labels_wide(ops.barrier_signals(bars)), bars)


def stride_sample(spark: SparkSession, root: str) -> DataFrame:
    """Every n-th default label per series and case, n from 15 minutes over the bar step."""
    s = bt.stride_sample(default_labels(spark, root))
    return s.select(*K, "side", "take_profit_r", "timestamp", "row_index")


def kept_label_trades(labels: DataFrame) -> DataFrame:
    """Greedy non-overlapping label trades, checkpointed: the selection reads
    its input several times and curves, streaks and period P&L read its
    output several times, so neither the labels nor the selection is
    recomputed per read."""
    trades = reuse(bt.label_trades(labels).select(*K, "side", "take_profit_r", "timestamp", "entry_timestamp",
                                                  "exit_timestamp", "return_r_net", "outcome", "holding_minutes"))
    return reuse(bt.non_overlapping(trades))


def non_overlapping_trades(spark: SparkSession, root: str) -> DataFrame:
    """Greedy non-overlapping label trades per series and case, in entry order."""
    kept = kept_label_trades(default_labels(spark, root))
    return kept.select(*K, "side", "take_profit_r", "timestamp", "entry_timestamp", "exit_timestamp",
                       "return_r_net", "position")


def _curve(labels: DataFrame) -> DataFrame:
    kept = kept_label_trades(labels).withColumn("r", bt.risk_normalized_r("return_r_net"))
    return bt.equity_curve(kept)


def equity_curve(spark: SparkSession, root: str) -> DataFrame:
    """Equity before and after each kept label trade, at 2% risk per trade."""
    c = _curve(default_labels(spark, root))
    return c.select(*K, "side", "take_profit_r", "timestamp", "r", "equity_before", "equity_after", "drawdown")


def loss_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Current and longest losing run per series and case over kept trades."""
    kept = kept_label_trades(default_labels(spark, root)).withColumn("r", bt.risk_normalized_r("return_r_net"))
    return bt.loss_streaks(kept)


def period_pnl(spark: SparkSession, root: str, period: str = "day") -> DataFrame:
    """Compounded P&L per series, case and UTC exit day, with the 4% limit."""
    return bt.period_pnl(_curve(default_labels(spark, root)), period)


def r_multiple_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Model-free per-case summary over stride-sampled, non-overlapping
    label trades; the summary is written as JSON and the trades as Parquet."""
    labels = default_labels(spark, root)
    sampled = reuse(bt.stride_sample(labels))
    kept = kept_label_trades(sampled.drop("row_index")).withColumn("r", bt.risk_normalized_r("return_r_net"))
    curve = reuse(bt.equity_curve(kept))
    summary = bt.case_summary(sampled, kept, curve, bt.loss_streaks(kept))
    path = work_path(spark, "r_multiple")
    curve.write.mode("overwrite").parquet(f"{path}/ledger")
    summary.coalesce(1).write.mode("overwrite").json(f"{path}/summary")
    return spark.read.schema(summary.schema).json(f"{path}/summary")


STEP_MS_SQL = r"""CASE WHEN regexp_full_match(timeframe, '[0-9]+[mhd]')
            THEN CAST(regexp_extract(timeframe, '^([0-9]+)', 1) AS BIGINT) *
                 CASE right(timeframe, 1) WHEN 'm' THEN 60000 WHEN 'h' THEN 3600000 ELSE 86400000 END END"""

TRIPLE_BARRIER_LABELS_SQL = r"""
WITH c AS (""" + CLEAN_BARS_SQL + r"""), s AS (
  SELECT *, row_number() OVER (PARTITION BY market, symbol, timeframe ORDER BY "timestamp") AS rn,
         """ + STEP_MS_SQL + r""" AS step_ms
  FROM c
), h AS (
  SELECT *, greatest(1, CAST(round_even(240 * 60000.0 / step_ms, 0) AS BIGINT)) AS hb FROM s WHERE step_ms IS NOT NULL
), sig AS (
  SELECT a.market, a.symbol, a.timeframe, a."timestamp", a.close, a.rn, a.hb, a.step_ms,
         n."timestamp" AS entry_timestamp, n.open AS entry_price, z.close AS close_h
  FROM h a
  JOIN h n ON n.market = a.market AND n.symbol = a.symbol AND n.timeframe = a.timeframe AND n.rn = a.rn + 1
  JOIN h z ON z.market = a.market AND z.symbol = a.symbol AND z.timeframe = a.timeframe AND z.rn = a.rn + a.hb
  WHERE z."timestamp" - a."timestamp" = a.hb * a.step_ms
), cases AS (
  SELECT side, CAST(k AS DOUBLE) AS k FROM (VALUES ('long', 1.0), ('long', 1.5), ('long', 3.0),
                                                ('short', 1.0), ('short', 1.5), ('short', 3.0)) v(side, k)
), touch AS (
  SELECT sig.market, sig.symbol, sig.timeframe, sig."timestamp", sig.close, sig.entry_timestamp, sig.entry_price,
         sig.close_h, sig.hb, sig.step_ms, cases.side, cases.k,
         min(p.rn - sig.rn) FILTER (WHERE (cases.side = 'long' AND p.low <= sig.entry_price * (1 - 0.005::DOUBLE))
                                       OR (cases.side = 'short' AND p.high >= sig.entry_price * (1 + 0.005::DOUBLE))) AS stop_i,
         min(p.rn - sig.rn) FILTER (WHERE (cases.side = 'long' AND p.high >= sig.entry_price * (1 + 0.005::DOUBLE * cases.k))
                                       OR (cases.side = 'short' AND p.low <= sig.entry_price * (1 - 0.005::DOUBLE * cases.k))) AS tp_i
  FROM sig CROSS JOIN cases
  JOIN h p ON p.market = sig.market AND p.symbol = sig.symbol AND p.timeframe = sig.timeframe
          AND p.rn BETWEEN sig.rn + 1 AND sig.rn + sig.hb
  GROUP BY ALL
), o AS (
  SELECT *, CASE WHEN NOT entry_price > 0 THEN 'invalid'
                 WHEN stop_i IS NOT NULL AND (tp_i IS NULL OR stop_i <= tp_i) THEN 'stop_loss'
                 WHEN tp_i IS NOT NULL THEN 'take_profit' ELSE 'time_expired' END AS outcome
  FROM touch
)
SELECT market, symbol, timeframe, "timestamp", side, k AS take_profit_r, close, entry_timestamp, entry_price, outcome,
       CASE outcome WHEN 'invalid' THEN 0.0 WHEN 'stop_loss' THEN -1.0 WHEN 'take_profit' THEN k
            ELSE (CASE side WHEN 'long' THEN 1 ELSE -1 END) * ((close_h - entry_price) / entry_price / 0.005::DOUBLE)
       END AS return_r_gross,
       CASE outcome WHEN 'invalid' THEN 0.0 WHEN 'stop_loss' THEN -1.0 WHEN 'take_profit' THEN k
            ELSE (CASE side WHEN 'long' THEN 1 ELSE -1 END) * ((close_h - entry_price) / entry_price / 0.005::DOUBLE)
       END - CASE outcome WHEN 'invalid' THEN return_r_gross_zero ELSE (10.0::DOUBLE / 10000) / 0.005::DOUBLE END
         AS return_r_net,
       CAST(CASE outcome WHEN 'invalid' THEN 0 WHEN 'stop_loss' THEN stop_i WHEN 'take_profit' THEN tp_i ELSE hb END
            * (step_ms // 60000) AS BIGINT) AS holding_minutes
FROM (SELECT *, 0.0 AS return_r_gross_zero FROM o)
"""


def triple_barrier_labels_sql(stop: float = 0.005, hold_minutes: int = 240) -> str:
    """The label SQL at another stop distance and holding time."""
    return (TRIPLE_BARRIER_LABELS_SQL.replace("240 * 60000.0", f"{int(hold_minutes)} * 60000.0")
            .replace("0.005::DOUBLE", f"{float(stop)!r}::DOUBLE"))


# Every stop (0.003, 0.005, 0.01) and holding time (60, 240 minutes) of the default sweep.
LABEL_SWEEP_SQL = "\nUNION ALL\n".join(
    f"""SELECT market, symbol, timeframe, "timestamp", {stop!r}::DOUBLE AS stop_distance_pct,
       CAST({hold} AS BIGINT) AS max_holding_minutes, side, take_profit_r, outcome, return_r_net, holding_minutes
FROM ({triple_barrier_labels_sql(stop, hold)})"""
    for stop in (0.003, 0.005, 0.01) for hold in (60, 240))

LABEL_OUTCOME_RATES_SQL = r"""
WITH l AS (""" + TRIPLE_BARRIER_LABELS_SQL + r""")
SELECT market, symbol, timeframe, side, take_profit_r, count(*) AS labels,
       coalesce(count(*) FILTER (WHERE outcome = 'take_profit') / nullif(count(*) FILTER (WHERE outcome <> 'invalid'), 0), 0.0) AS take_profit_rate,
       coalesce(count(*) FILTER (WHERE outcome = 'stop_loss') / nullif(count(*) FILTER (WHERE outcome <> 'invalid'), 0), 0.0) AS stop_loss_rate,
       coalesce(count(*) FILTER (WHERE outcome = 'time_expired') / nullif(count(*) FILTER (WHERE outcome <> 'invalid'), 0), 0.0) AS time_expired_rate,
       avg(return_r_net) AS mean_net_r
FROM l GROUP BY ALL
"""

STRIDE_SAMPLE_SQL = r"""
WITH l AS (""" + TRIPLE_BARRIER_LABELS_SQL + r"""), i AS (
  SELECT market, symbol, timeframe, side, take_profit_r, "timestamp",
         row_number() OVER (PARTITION BY market, symbol, timeframe, side, take_profit_r ORDER BY "timestamp") - 1 AS row_index,
         greatest(1, round_even(15.0 / ((""" + STEP_MS_SQL + r""") / 60000.0), 0)) AS n
  FROM l
)
SELECT market, symbol, timeframe, side, take_profit_r, "timestamp", row_index FROM i WHERE row_index % n = 0
"""

NON_OVERLAPPING_TRADES_SQL = r"""
WITH RECURSIVE l AS (""" + TRIPLE_BARRIER_LABELS_SQL + r"""), t AS (
  SELECT market, symbol, timeframe, side, take_profit_r, "timestamp", entry_timestamp,
         entry_timestamp + holding_minutes * 60000 AS exit_timestamp, return_r_net,
         row_number() OVER (PARTITION BY market, symbol, timeframe, side, take_profit_r ORDER BY entry_timestamp) AS rn
  FROM l WHERE outcome <> 'invalid'
), nxt AS (
  SELECT a.market, a.symbol, a.timeframe, a.side, a.take_profit_r, a.rn, min(b.rn) AS nrn
  FROM t a LEFT JOIN t b ON b.market = a.market AND b.symbol = a.symbol AND b.timeframe = a.timeframe
        AND b.side = a.side AND b.take_profit_r = a.take_profit_r AND b.entry_timestamp >= a.exit_timestamp
  GROUP BY ALL
), chain AS (
  SELECT market, symbol, timeframe, side, take_profit_r, rn, 0 AS position FROM t WHERE rn = 1
  UNION ALL
  SELECT c.market, c.symbol, c.timeframe, c.side, c.take_profit_r, n.nrn, c.position + 1
  FROM chain c JOIN nxt n ON n.market = c.market AND n.symbol = c.symbol AND n.timeframe = c.timeframe
       AND n.side = c.side AND n.take_profit_r = c.take_profit_r AND n.rn = c.rn
  WHERE n.nrn IS NOT NULL
)
SELECT t.market, t.symbol, t.timeframe, t.side, t.take_profit_r, t."timestamp", t.entry_timestamp, t.exit_timestamp,
       t.return_r_net, CAST(chain.position AS BIGINT) AS position
FROM chain JOIN t USING (market, symbol, timeframe, side, take_profit_r, rn)
"""


RISK_NORMALIZED_R_SQL = ("(return_r_net - 0.0005::DOUBLE / 0.005::DOUBLE) / "
                         "(1 + 0.001::DOUBLE / 0.005::DOUBLE + 0.0005::DOUBLE / 0.005::DOUBLE)")
CASE_KEY_SQL = "market, symbol, timeframe, side, take_profit_r"

EQUITY_ROWS_SQL = r"""
WITH k AS (""" + NON_OVERLAPPING_TRADES_SQL + r"""), r AS (SELECT *, """ + RISK_NORMALIZED_R_SQL + r""" AS r FROM k)
SELECT *,
       product(1 + r * 0.02::DOUBLE) OVER (PARTITION BY """ + CASE_KEY_SQL + r""" ORDER BY position
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity_after,
       coalesce(product(1 + r * 0.02::DOUBLE) OVER (PARTITION BY """ + CASE_KEY_SQL + r""" ORDER BY position
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1.0) AS equity_before
FROM r
"""

EQUITY_CURVE_SQL = r"""
WITH e AS (""" + EQUITY_ROWS_SQL + r""")
SELECT market, symbol, timeframe, side, take_profit_r, "timestamp", r, equity_before, equity_after,
       equity_after / greatest(1.0, max(equity_after) OVER (PARTITION BY """ + CASE_KEY_SQL + r""" ORDER BY position
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS drawdown
FROM e
"""

LOSS_STREAKS_SQL = r"""
WITH e AS (""" + EQUITY_ROWS_SQL + r"""),
i AS (SELECT *, sum(CASE WHEN r < 0 THEN 0 ELSE 1 END) OVER (PARTITION BY """ + CASE_KEY_SQL + r""" ORDER BY position) AS isl FROM e),
runs AS (SELECT """ + CASE_KEY_SQL + r""", isl, count(*) AS len, max(position) AS endpos FROM i WHERE r < 0 GROUP BY ALL),
a AS (SELECT """ + CASE_KEY_SQL + r""", count(*) FILTER (WHERE r < 0) AS losses, count(*) FILTER (WHERE r > 0) AS wins,
             max(position) AS lastpos FROM e GROUP BY ALL)
SELECT market, symbol, timeframe, side, take_profit_r, losses, wins,
       CAST(coalesce(max(len), 0) AS BIGINT) AS longest_streak,
       CAST(coalesce(max(len) FILTER (WHERE endpos = lastpos), 0) AS BIGINT) AS current_streak
FROM a LEFT JOIN runs USING (market, symbol, timeframe, side, take_profit_r)
GROUP BY market, symbol, timeframe, side, take_profit_r, losses, wins, lastpos
"""

PERIOD_PNL_SQL = r"""
WITH e AS (""" + EQUITY_ROWS_SQL + r"""),
x AS (SELECT """ + CASE_KEY_SQL + r""", strftime(make_timestamp(exit_timestamp * 1000), '%Y-%m-%d') AS period,
             arg_min(equity_before, position) AS opening_equity, arg_max(equity_after, position) AS closing
      FROM e GROUP BY ALL),
n AS (SELECT """ + CASE_KEY_SQL + r""", strftime(make_timestamp(entry_timestamp * 1000), '%Y-%m-%d') AS period,
             count(*) AS entries FROM e GROUP BY ALL)
SELECT market, symbol, timeframe, side, take_profit_r, period, opening_equity, closing - opening_equity AS pnl,
       closing - opening_equity <= -(opening_equity * 0.04::DOUBLE) AS breached,
       CAST(coalesce(entries, 0) AS BIGINT) AS entries
FROM x LEFT JOIN n USING (market, symbol, timeframe, side, take_profit_r, period)
"""


def _wide_sql() -> str:
    cases = [(s, k, f"{s}_tp_{k.replace('.', '_')}r") for s in ("long", "short") for k in ("1.0", "1.5", "3.0")]
    cols = []
    for s, k, n in cases:
        for f in ("outcome", "return_r_gross", "return_r_net", "holding_minutes"):
            cols.append(f"max({f}) FILTER (WHERE side = '{s}' AND take_profit_r = {k}) AS {n}_{f}")
    return r"""
WITH l AS (""" + TRIPLE_BARRIER_LABELS_SQL + r""")
SELECT market, symbol, timeframe, "timestamp", make_timestamp("timestamp" * 1000) AS datetime_utc,
       any_value(close) AS close, any_value(entry_timestamp) AS entry_timestamp, any_value(entry_price) AS entry_price,
       make_timestamp(any_value(entry_timestamp) * 1000) AS entry_datetime_utc, 0.005::DOUBLE AS stop_distance_pct,
       CAST(240 AS BIGINT) AS max_holding_minutes, 10.0::DOUBLE AS round_trip_cost_bps, 'next_bar_open' AS entry_rule,
       true AS label_horizon_complete,
       """ + ",\n       ".join(cols) + r"""
FROM l GROUP BY market, symbol, timeframe, "timestamp"
"""


LABEL_CASES_WIDE_SQL = _wide_sql()

STORE_CONTRACT_CHECK_SQL = r"""
WITH c AS (""" + CLEAN_BARS_SQL + r"""), w AS (""" + LABEL_CASES_WIDE_SQL + r"""),
n AS (SELECT market, symbol, timeframe, "timestamp",
             lead("timestamp") OVER (PARTITION BY market, symbol, timeframe ORDER BY "timestamp") AS next_ts FROM c)
SELECT w.market, w.symbol, w.timeframe, count(*) AS rows,
       count(*) FILTER (WHERE w."timestamp" IS NULL OR w.entry_timestamp IS NULL OR w.entry_price IS NULL
         OR long_tp_1_0r_outcome IS NULL OR long_tp_1_5r_outcome IS NULL OR long_tp_3_0r_outcome IS NULL
         OR short_tp_1_0r_outcome IS NULL OR short_tp_1_5r_outcome IS NULL OR short_tp_3_0r_outcome IS NULL
         OR long_tp_1_0r_return_r_net IS NULL OR long_tp_1_5r_return_r_net IS NULL OR long_tp_3_0r_return_r_net IS NULL
         OR short_tp_1_0r_return_r_net IS NULL OR short_tp_1_5r_return_r_net IS NULL
         OR short_tp_3_0r_return_r_net IS NULL) AS null_required,
       count(*) FILTER (WHERE NOT coalesce(stop_distance_pct > 0, false)) AS bad_stop,
       count(*) FILTER (WHERE n.next_ts IS NULL OR w.entry_timestamp <> n.next_ts OR entry_rule <> 'next_bar_open'
                          OR NOT coalesce(label_horizon_complete, false)) AS bad_entry
FROM w LEFT JOIN n USING (market, symbol, timeframe, "timestamp")
GROUP BY ALL
"""

STORE_CONTRACT_CHECK_SQL = STORE_CONTRACT_CHECK_SQL.rstrip() + "\n"
STORE_CONTRACT_CHECK_SQL = "SELECT *, rows > 0 AND null_required = 0 AND bad_stop = 0 AND bad_entry = 0 AS ok FROM (" + \
    STORE_CONTRACT_CHECK_SQL + ")"
