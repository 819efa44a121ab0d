import json

import pytest
from pyspark.sql import functions as F

from marketframe.operators import features as ops
from marketframe.operators.features import bar_features, incremental_features, reconcile
from marketframe.plans.bars import load_clean_bars
from marketframe.plans import features as plans
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck_frame, spark_frame

KEY = ["market", "symbol", "timeframe", "timestamp"]
M0 = 1704067200000  # Monday 2024-01-01 00:00 UTC


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feature_backfill_matches_sql(spark, scale):
    root = data_root(scale)
    got = spark_frame(plans.feature_backfill(spark, root))
    want = duck_frame(root, plans.FEATURE_BACKFILL_SQL)
    assert_same_rows(got, want, keys=KEY)


def test_read_series_matches_sql(spark):
    root = data_root("sf0.1")
    got = spark_frame(plans.read_series(spark, root))
    want = duck_frame(root, plans.READ_SERIES_SQL)
    assert len(want) > 0
    assert_same_rows(got, want, keys=KEY)
    # a range that holds rows, checked against a plain filter of all features
    got = spark_frame(plans.read_series(spark, root, symbol="btc/usdt", start="2024-01-03T00:00:00Z",
                                        end="2024-01-04T06:00:00Z"))
    allf = duck_frame(root, plans.FEATURE_BACKFILL_SQL)
    want = allf[(allf.symbol == "BTC/USDT") & (allf.market == "spot") & (allf.timeframe == "1m")
                & (allf.timestamp >= 1704240000000) & (allf.timestamp < 1704348000000)]
    assert len(want) > 0
    assert_same_rows(got, want[list(got.columns)], keys=KEY)


def test_csv_export_round_trip(spark):
    root = data_root("sf0.01")
    got = spark_frame(plans.bars_csv_export(spark, root))
    want = duck_frame(root, plans.BARS_CSV_EXPORT_SQL)
    assert_same_rows(got, want, keys=KEY, tol=0.0)


def test_bar_messages_parse_back(spark):
    root = data_root("sf0.01")
    msgs = plans.bar_messages(spark, root).toPandas()
    want = duck_frame(root, plans.BARS_CSV_EXPORT_SQL.replace(", ma_5, return_1m FROM f", " FROM f"))
    assert msgs["key"].isna().all()
    rows = [json.loads(v) for v in msgs["value"]]
    import pandas as pd
    assert_same_rows(pd.DataFrame(rows)[list(want.columns)], want, keys=KEY, tol=0.0)


def _bars(spark, rows):
    return spark.createDataFrame(
        [("spot", "BTC/USDT", "1m", M0 + m * 60000, c, c, c, c, 1.0, run) for m, c, run in rows],
        "market string, symbol string, timeframe string, timestamp bigint, open double, high double, "
        "low double, close double, volume double, run_id string").withColumn(
        "datetime_utc", F.timestamp_millis("timestamp"))


def test_six_bar_features(spark):
    closes = [100, 102, 101, 103, 104, 106]
    df = bar_features(_bars(spark, [(m, float(c), "a") for m, c in enumerate(closes)]), block_ms=2 * 60000)
    got = {r["timestamp"]: (r["ma_5"], r["return_1m"]) for r in df.collect()}
    assert got[M0][0] == 100 and got[M0][1] == 0
    assert got[M0 + 5 * 60000][0] == pytest.approx(103.2)
    assert got[M0 + 2 * 60000][1] == pytest.approx(-0.009804, abs=1e-6)


@pytest.mark.parametrize("stored,status,ma", [
    ([0, 1, 2, 3, 4], "applied_4_rows", 103.2),
    ([0, 1, 3, 4], "partial_2_rows", 104.333333),
    ([0, 1, 2, 3], "unavailable_or_gap", 106.0),
    ([], "unavailable", 106.0),
])
def test_boundary_status(spark, stored, status, ma):
    closes = [100, 102, 101, 103, 104, 106]
    rows = [(m, float(closes[m]), "old") for m in stored] + [(5, 106.0, "new")]
    out = {r["run_id"]: r for r in incremental_features(_bars(spark, rows)).where("run_id = 'new'").collect()}
    assert out["new"]["boundary_status"] == status
    assert out["new"]["ma_5"] == pytest.approx(ma, abs=1e-6)


def test_reconcile_counts_mismatches(spark):
    a = spark.createDataFrame([("s", 1, 1.0), ("s", 2, 2.0), ("s", 3, 3.0)], "k string, t int, v double")
    e = spark.createDataFrame([("s", 1, 1.0), ("s", 2, 2.5), ("s", 4, 4.0)], "k string, t int, v double")
    r = reconcile(a, e, ["k", "t"], ["v"], group=["k"]).first()
    assert (r["matched"], r["only_actual"], r["only_expected"], r["v_mismatches"]) == (2, 1, 1, 1)


@pytest.mark.parametrize("scale,block_hours", [("sf0.01", 24 * 7), ("sf0.01", 1), ("odd", 3)])
def test_blocked_chunk_features_equal_one_window_per_chunk(spark, scale, block_hours):
    bars = load_clean_bars(spark, data_root(scale))
    blocked = spark_frame(ops.incremental_features(bars, block_ms=block_hours * 3_600_000))
    plain = spark_frame(ops.incremental_features_per_chunk(bars))
    assert len(plain) > 0
    assert_same_rows(blocked, plain, keys=["market", "symbol", "timeframe", "run_id", "timestamp"], tol=1e-12)
