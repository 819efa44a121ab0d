import pytest

from marketframe.plans import bars as plans
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck_frame, spark_frame

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_clean_bars_matches_sql(spark, scale):
    root = data_root(scale)
    got = spark_frame(plans.clean_bars(spark, root))
    want = duck_frame(root, plans.CLEAN_BARS_SQL)
    assert_same_rows(got, want, keys=["market", "symbol", "timeframe", "timestamp"])


@pytest.mark.parametrize("scale", SCALES)
def test_next_direction_matches_sql(spark, scale):
    root = data_root(scale)
    got = spark_frame(plans.next_direction_target(spark, root))
    want = duck_frame(root, plans.NEXT_DIRECTION_TARGET_SQL)
    assert_same_rows(got, want, keys=["market", "symbol", "timeframe", "timestamp"])


@pytest.mark.parametrize("scale", SCALES)
def test_calendar_features_match_sql(spark, scale):
    root = data_root(scale)
    got = spark_frame(plans.calendar_features(spark, root))
    want = duck_frame(root, plans.CALENDAR_FEATURES_SQL)
    assert_same_rows(got, want, keys=["market", "symbol", "timeframe", "timestamp"])


def test_timeframes_match_sql(spark):
    root = data_root("sf0.01")
    assert_same_rows(spark_frame(plans.timeframes(spark, root)), duck_frame(root, plans.TIMEFRAMES_SQL))
