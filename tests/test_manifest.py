import datetime as dt
import random

from marketframe.operators import manifest as ops
from marketframe.plans import manifest as plans
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck_frame, spark_frame


def test_latest_runs_match_sql(spark):
    root = data_root("sf0.1")
    assert_same_rows(spark_frame(plans.latest_runs(spark, root)), duck_frame(root, plans.LATEST_RUNS_SQL),
                     keys=["processor", "market", "symbol", "timeframe", "range_start", "range_end"])


def test_pending_ranges_match_sql(spark):
    root = data_root("sf0.1")
    assert_same_rows(spark_frame(plans.pending_ranges(spark, root)), duck_frame(root, plans.PENDING_RANGES_SQL),
                     keys=["request_id", "chunk_start"])


def _req(spark, start, end, days=14):
    return spark.createDataFrame([(1, "spot", "BTC/USDT", "1m", start, end, "apache_flink_pyflink_batch", days,
                                   dt.datetime(2024, 2, 1))],
                                 "request_id bigint, market string, symbol string, timeframe string, "
                                 "start_date date, end_date date, processor string, chunk_days int, "
                                 "requested_at timestamp")


MARKER_COLS = ("run_id string, processor string, market string, symbol string, timeframe string, "
               "range_start timestamp, range_end timestamp, schema_version string, rows bigint, "
               "boundary_context_rows int, boundary_context_status string, files array<string>, saved_at timestamp")


def test_chunks_and_version_rule(spark):
    req = _req(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    chunks = sorted((r["chunk_start"], r["chunk_end"]) for r in ops.request_chunks(req).collect())
    assert chunks == [(dt.date(2024, 1, 1), dt.date(2024, 1, 15)), (dt.date(2024, 1, 15), dt.date(2024, 1, 29)),
                      (dt.date(2024, 1, 29), dt.date(2024, 1, 31))]
    markers = spark.createDataFrame([
        ("a", "apache_flink_pyflink_batch", "spot", "BTC/USDT", "1m", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 15),
         "ohlcv_basic_v2_boundary4", 1, 0, "unavailable", [], dt.datetime(2024, 1, 16)),
        ("b", "apache_flink_pyflink_batch", "spot", "BTC/USDT", "1m", dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 29),
         None, 1, 0, "unavailable", [], dt.datetime(2024, 1, 30)),
    ], MARKER_COLS)
    pending = sorted(r["chunk_start"] for r in ops.pending_ranges(req, markers).collect())
    assert pending == [dt.date(2024, 1, 15), dt.date(2024, 1, 29)]
