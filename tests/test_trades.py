import pytest

from marketframe.operators import trades as ops
from marketframe.plans import trades as plans
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck_frame, spark_frame

M0 = 1704067200000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_trades_match_sql(spark, scale):
    root = data_root(scale)
    assert_same_rows(spark_frame(plans.clean_trades(spark, root)), duck_frame(root, plans.CLEAN_TRADES_SQL),
                     keys=["market", "symbol", "id", "timestamp", "price", "amount"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trade_context_matches_sql(spark, scale):
    root = data_root(scale)
    assert_same_rows(spark_frame(plans.trade_context(spark, root)), duck_frame(root, plans.TRADE_CONTEXT_SQL),
                     keys=["market", "symbol", "timestamp"])


def test_bars_from_trades_match_sql(spark):
    root = data_root("sf0.01")
    assert_same_rows(spark_frame(plans.bars_from_trades(spark, root)), duck_frame(root, plans.BARS_FROM_TRADES_SQL),
                     keys=["market", "symbol", "timestamp"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_collection_stats_match_sql(spark, scale):
    root = data_root(scale)
    assert_same_rows(spark_frame(plans.trade_collection_stats(spark, root)),
                     duck_frame(root, plans.TRADE_COLLECTION_STATS_SQL), keys=["market", "symbol", "day"])


def test_thousand_and_one_trades_in_one_millisecond(spark):
    rows = [("spot", "BTC/USDT", str(i), M0, 100.0, 1.0, "buy" if i % 2 else "sell", None) for i in range(1, 1002)]
    rows.append(("spot", "BTC/USDT", "1000", M0, 100.0, 1.0, "sell", None))
    rows.append(("spot", "BTC/USDT", "1002", M0, 100.0, 0.0, "buy", None))
    df = spark.createDataFrame(rows, "market string, symbol string, id string, timestamp bigint, price double, "
                                     "amount double, side string, info struct<m:boolean>")
    r = ops.trade_context(ops.clean_trades(df)).first()
    assert r["trade_count"] == 1001 and r["trade_notional"] == 100100 and r["trade_vwap"] == 100
    assert (r["taker_buy_volume"], r["taker_sell_volume"]) == (501, 500)
    assert r["taker_volume_imbalance"] == pytest.approx(1 / 1001)
