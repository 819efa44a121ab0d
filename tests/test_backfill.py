import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketframe.operators.features import bar_features
from marketframe.operators.manifest import pending_ranges
from marketframe.plans.backfill import feature_store, run_backfill
from marketframe.plans.bars import load_clean_bars
from marketframe.plans.features import read_series
from marketframe.session import work_path
from marketframe.sources.tables import RAW_SCHEMAS, read_table
from tests.conftest import data_root

DAY = 86_400_000
NOON = int(dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)


def write_tables(spark, bars, requests, markers=()):
    """Landed tables made up for the test: hourly bars at given hours after noon of January 1st, requests and markers."""
    root = work_path(spark, "test-backfill")
    bar = lambda series, hour: (*series, "1h", "landed", NOON + hour * 3_600_000, *[str(100.0 + hour % 7)] * 4, "1", dt.datetime(2024, 2, 1))
    spark.createDataFrame([bar(s, h) for s, hours in bars.items() for h in hours], RAW_SCHEMAS["bars_raw"]).write.parquet(f"{root}/bars_raw.parquet")
    day = lambda n: dt.date(2024, 1, n)
    spark.createDataFrame([(i, *s, "1h", day(a), day(b), "apache_flink_pyflink_batch", n, dt.datetime(2024, 2, 1)) for i, (s, a, b, n) in enumerate(requests)],
                          RAW_SCHEMAS["backfill_requests"]).write.parquet(f"{root}/backfill_requests.parquet")
    at = lambda n: dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)
    spark.createDataFrame([("old", "apache_flink_pyflink_batch", *s, "1h", at(a), at(b), version, 1, None, None, [], at(b)) for s, a, b, version in markers],
                          RAW_SCHEMAS["run_markers"]).write.parquet(f"{root}/run_markers.parquet")
    return root


A, B = ("spot", "A/USDT"), ("usdm", "B/USDT:USDT")


def test_chunks_overlaps_gaps_and_second_run(spark):
    hours = [h for h in range(0, 24 * 9) if not 30 <= h < 80]
    root = write_tables(spark, {A: hours, B: range(3)}, [(A, 1, 8, 3), (A, 2, 10, 4), (A, 1, 4, 3), (B, 1, 3, 1), (("spot", "C/USDT"), 1, 2, 1)],
                        [(A, 4, 7, "ohlcv_basic_v2_boundary4"), (A, 1, 4, None)])
    path = work_path(spark, "test-store")
    result = {(r["symbol"][0], r["chunk_start"].day, r["chunk_end"].day): (r["rows"], r["status"]) for r in run_backfill(spark, root, path).collect()}
    count = lambda a, b: sum((a - 1) * DAY <= 12 * 3_600_000 + h * 3_600_000 < (b - 1) * DAY for h in hours)
    assert result == {("A", 1, 4): (count(1, 4), "processed"), ("A", 4, 7): (0, "skipped_existing_marker"), ("A", 7, 8): (count(7, 8), "processed"),
                      ("A", 2, 6): (count(2, 6), "processed"), ("A", 6, 10): (count(6, 10), "processed"), ("B", 1, 2): (3, "processed"),
                      ("B", 2, 3): (0, "failed_missing_raw_file"), ("C", 1, 2): (0, "failed_missing_raw_file")}
    stored = {(r["symbol"], r["timestamp"]): (r["ma_5"], r["return_1m"]) for r in feature_store(spark, path).read().collect()}
    assert feature_store(spark, path).read().count() == len(stored) == count(1, 10) + 3
    whole = {(r["symbol"], r["timestamp"]): (r["ma_5"], r["return_1m"]) for r in bar_features(load_clean_bars(spark, root)).collect()}
    assert all(stored[k] == pytest.approx(whole[k], abs=1e-9) for k in stored)

    markers = read_table(spark, root, "run_markers").unionByName(feature_store(spark, path).markers().drop("publication"))
    assert {(r["symbol"][0], r["chunk_start"].day) for r in pending_ranges(read_table(spark, root, "backfill_requests"), markers).collect()} == {("B", 2), ("C", 1)}
    again = run_backfill(spark, root, path).collect()
    assert sum(r["rows"] for r in again) == 0 and {r["status"] for r in again} == {"skipped_existing_marker", "failed_missing_raw_file"}
    assert feature_store(spark, path).read().count() == len(stored)


def test_features_of_single_days_equal_whole_history(spark):
    hours = [0, 1, 2, 40, 70, 71, 100, 101, 102, 103, 104, 105, 130]
    root, path = write_tables(spark, {A: hours}, [(A, 5, 6, 1), (A, 7, 8, 1)]), work_path(spark, "test-store")
    run_backfill(spark, root, path)
    whole = {r["timestamp"]: (r["ma_5"], r["return_1m"]) for r in bar_features(load_clean_bars(spark, root)).collect()}
    stored = feature_store(spark, path).read().collect()
    assert {r["timestamp"] for r in stored} == {NOON + h * 3_600_000 for h in hours if (h + 12) // 24 in (4, 6)}
    assert all((r["ma_5"], r["return_1m"]) == pytest.approx(whole[r["timestamp"]], abs=1e-9) for r in stored)


def test_a_series_is_read_from_the_store(spark):
    root, path = write_tables(spark, {A: range(60), B: range(60)}, [(A, 1, 3, 1), (B, 1, 4, 3)]), work_path(spark, "test-store")
    run_backfill(spark, root, path)
    read = lambda **where: {r["timestamp"]: (r["ma_5"], r["return_1m"]) for r in read_series(
        spark, root, "ausdt", "spot", "1h", "2024-01-01T20:00:00Z", "2024-01-02T06:00:00Z", **where).collect()}
    stored, built = read(store_path=path), read()
    assert stored.keys() == built.keys() and len(built) == 10
    assert all(stored[t] == pytest.approx(built[t], abs=1e-9) for t in built)


def test_readers_see_only_marked_and_newest_rows(spark):
    root, path = write_tables(spark, {A: range(48)}, [(A, 1, 2, 1)]), work_path(spark, "test-store")
    run_backfill(spark, root, path)
    store = feature_store(spark, path)
    before = store.read().collect()
    publication, back = store.write(store.read().withColumn("close", F.lit(-1.0)))
    assert back.count() == len(before) and store.read().where("close < 0").isEmpty()
    marker = store.markers().drop("publication", "saved_at", "files", "schema_version")
    store.mark(publication, marker)
    assert store.read().count() == len(before) and store.read().where("close > 0").isEmpty()


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_landed_tables(spark, scale):
    path = work_path(spark, "test-store")
    rows = run_backfill(spark, data_root(scale), path).collect()
    assert len({tuple(r)[:5] for r in rows}) == len(rows) > 0
    assert all((r["rows"] > 0) == (r["status"] == "processed") for r in rows)


def test_same_ranges_in_any_time_zone(spark):
    root = data_root("sf0.1")
    plan = lambda: sorted(map(str, pending_ranges(read_table(spark, root, "backfill_requests"), read_table(spark, root, "run_markers")).collect()))
    expected = plan()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert plan() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
