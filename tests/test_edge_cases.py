import pytest
from pyspark.sql import functions as F

from marketframe.functions.time import DAY_MS, calendar_columns
from marketframe.operators import features, labels

M0 = 1704067200000


def test_bars_longer_than_a_week_are_labelled(spark):
    rows = [("spot", "A/B", "10d", M0 + i * 10 * DAY_MS, 100.0, 100.1, 99.9, 100.0) for i in range(10)]
    bars = spark.createDataFrame(rows, "market string, symbol string, timeframe string, timestamp long, open double, high double, low double, close double")
    assert labels.barrier_signals(bars).count() == 9


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_calendar_follows_utc_in_any_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        # 2023-12-31 23:59 UTC, a Sunday.
        row = spark.createDataFrame([(M0 - 60_000,)], "t long").select(*(c.alias(n) for n, c in calendar_columns("t").items())).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [str(x) for x in row] == ["23", "59", "6", "2023-12-31", "2023-W52"]


def test_rows_off_the_grid_end_the_warm_up(spark):
    def status(stored):
        rows = [("spot", "A/B", "1m", M0 - t, "r1", 100.0) for t in stored] + [("spot", "A/B", "1m", M0, "r2", 106.0)]
        bars = spark.createDataFrame(rows, "market string, symbol string, timeframe string, timestamp long, run_id string, close double")
        row = features.incremental_features(bars).where(F.col("run_id") == "r2").first()
        return row["boundary_status"], row["boundary_rows"], round(row["ma_5"], 6)

    minutes = [60_000 * i for i in range(1, 7)]
    assert status(minutes) == ("applied_4_rows", 4, 101.2)
    assert status([30_000, *minutes]) == ("unavailable_or_gap", 0, 106.0)
    assert status([60_000, 120_000, 150_000, 180_000]) == ("partial_2_rows", 2, 102.0)
