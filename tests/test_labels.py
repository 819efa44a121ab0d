import pytest
from pyspark.sql import functions as F

from marketframe.operators import labels as ops
from marketframe.operators import trades_r as bt
from marketframe.plans import labels as plans
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck_frame, spark_frame

LKEY = ["market", "symbol", "timeframe", "timestamp", "side", "take_profit_r"]
M0 = 1704067200000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_labels_match_sql(spark, scale):
    root = data_root(scale)
    got = spark_frame(plans.triple_barrier_labels(spark, root))
    want = duck_frame(root, plans.TRIPLE_BARRIER_LABELS_SQL)
    assert len(want) > 0 or scale == "odd"
    assert_same_rows(got, want, keys=LKEY)


def test_small_blocks_give_the_same_labels(spark):
    root = data_root("sf0.01")
    bars = plans.load_clean_bars(spark, root)
    a = spark_frame(ops.triple_barrier_labels(bars, block_ms=5 * 3_600_000))
    want = duck_frame(root, plans.TRIPLE_BARRIER_LABELS_SQL)
    assert_same_rows(a, want, keys=LKEY)


def test_outcome_rates_match_sql(spark):
    root = data_root("sf0.01")
    assert_same_rows(spark_frame(plans.label_outcome_rates(spark, root)),
                     duck_frame(root, plans.LABEL_OUTCOME_RATES_SQL),
                     keys=["market", "symbol", "timeframe", "side", "take_profit_r"])


def test_stride_sample_matches_sql(spark):
    root = data_root("sf0.01")
    assert_same_rows(spark_frame(plans.stride_sample(spark, root)), duck_frame(root, plans.STRIDE_SAMPLE_SQL),
                     keys=LKEY)


def test_non_overlapping_matches_recursive_sql(spark):
    root = data_root("sf0.01")
    assert_same_rows(spark_frame(plans.non_overlapping_trades(spark, root)),
                     duck_frame(root, plans.NON_OVERLAPPING_TRADES_SQL), keys=LKEY)


def _ten_bars(spark, drop_minute=None):
    rows = [(0, 100.2, 99.8, 100), (1, 101.2, 99.8, 100), (2, 100.2, 98.8, 100), (3, 101.2, 98.8, 100),
            (4, 100.2, 99.8, 100), (5, 100.2, 99.8, 100), (6, 100.6, 99.8, 100.5), (7, 100.2, 99.8, 100),
            (8, 100.2, 99.4, 99.5), (9, 101.2, 99.8, 101)]
    data = [("spot", "BTC/USDT", "1m", M0 + m * 60000, 100.0, float(h), float(lo), float(c), 1.0)
            for m, h, lo, c in rows if m != drop_minute]
    return spark.createDataFrame(data, "market string, symbol string, timeframe string, timestamp bigint, "
                                       "open double, high double, low double, close double, volume double")


SPEC = ops.BarrierSpec(stop=0.01, targets=(1.0,), hold_minutes=3, cost_bps=10)


def test_ten_bars_seven_labels(spark):
    lab = ops.triple_barrier_labels(_ten_bars(spark), SPEC, block_ms=2 * 60000).collect()
    got = {(r["timestamp"] - M0) // 60000: {} for r in lab}
    for r in lab:
        got[(r["timestamp"] - M0) // 60000][r["side"]] = (r["outcome"], round(r["return_r_net"], 9), r["holding_minutes"])
    assert sorted(got) == [0, 1, 2, 3, 4, 5, 6]
    assert got[0]["long"] == ("take_profit", 0.9, 1) and got[0]["short"] == ("stop_loss", -1.1, 1)
    assert got[2]["long"][0] == "stop_loss" and got[2]["short"][0] == "stop_loss"
    assert got[3]["long"] == ("time_expired", 0.4, 3) and got[3]["short"] == ("time_expired", -0.6, 3)
    assert got[6]["long"] == ("take_profit", 0.9, 3)


def test_removing_a_bar_breaks_horizons(spark):
    lab = ops.triple_barrier_labels(_ten_bars(spark, drop_minute=5), SPEC)
    assert sorted({(r["timestamp"] - M0) // 60000 for r in lab.collect()}) == [0, 1, 6]


def test_ten_bars_backtest(spark):
    lab = ops.triple_barrier_labels(_ten_bars(spark), SPEC).where("side = 'long'")
    kept = plans.kept_label_trades(lab)
    assert sorted((r["timestamp"] - M0) // 60000 for r in kept.collect()) == [0, 1, 2, 3, 6]
    kept = kept.withColumn("r", bt.risk_normalized_r("return_r_net", stop=0.01, cost=0.001))
    curve = bt.equity_curve(kept, block_ms=2 * 60000).orderBy("position").collect()
    assert (curve[-1]["equity_after"] - 1) * 100 == pytest.approx(-0.497567, abs=1e-6)
    assert min(r["drawdown"] for r in curve) == pytest.approx(-0.0396, abs=1e-9)
    streak = bt.loss_streaks(kept, block_ms=2 * 60000).first()
    assert streak["longest_streak"] == 2


def test_wide_round_trip(spark):
    root = data_root("sf0.01")
    bars = plans.load_clean_bars(spark, root)
    sig = ops.barrier_signals(bars)
    back = spark_frame(ops.wide_to_long(ops.labels_wide(sig)))
    assert_same_rows(back, spark_frame(ops.labels_long(sig).select(*plans.LABEL_COLUMNS)), keys=LKEY, tol=0)


def test_store_contract_is_clean_on_fresh_labels(spark):
    rows = plans.store_contract_check(spark, data_root("sf0.01")).collect()
    assert rows and all(r["ok"] for r in rows)


def test_invalid_spec_is_refused():
    with pytest.raises(ValueError):
        ops.BarrierSpec(stop=1.5).validate()
    with pytest.raises(ValueError):
        ops.BarrierSpec(cost_bps=-1).validate()


@pytest.mark.parametrize("block_hours", [2, 24, 24 * 7])
def test_blocked_non_overlap_equals_scan(spark, block_hours):
    root = data_root("sf0.01")
    trades = bt.label_trades(plans.default_labels(spark, root)).select(
        *plans.K, "side", "take_profit_r", "timestamp", "entry_timestamp", "exit_timestamp", "return_r_net")
    blocked = spark_frame(bt.non_overlapping(trades, block_ms=block_hours * 3_600_000))
    scan = spark_frame(bt.non_overlapping_scan(trades))
    assert_same_rows(blocked, scan, keys=LKEY, tol=0)


def test_blocked_non_overlap_with_tiny_arrow_batches(spark):
    root = data_root("sf0.01")
    trades = bt.label_trades(plans.default_labels(spark, root)).select(
        *plans.K, "side", "take_profit_r", "timestamp", "entry_timestamp", "exit_timestamp", "return_r_net")
    scan = spark_frame(bt.non_overlapping_scan(trades))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        blocked = spark_frame(bt.non_overlapping(trades, block_ms=2 * 3_600_000))
    finally:
        spark.conf.set(key, before)
    assert_same_rows(blocked, scan, keys=LKEY, tol=0)


def test_one_pass_sweep_equals_a_pass_per_holding_time(spark):
    bars = plans.load_clean_bars(spark, data_root("sf0.01"))
    together = spark_frame(ops.label_sweep(bars, holds=(60, 240)))
    apart = ops.label_sweep(bars, holds=(60,)).unionByName(ops.label_sweep(bars, holds=(240,)))
    assert len(together) > 0
    assert_same_rows(together, spark_frame(apart),
                     keys=LKEY + ["stop_distance_pct", "max_holding_minutes"], tol=0)
