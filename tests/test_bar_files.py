import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketframe.plans.bars import bars_of_files, clean_bars
from marketframe.session import work_path
from marketframe.sources.csv import RAW_CSV_COLUMNS, land_bar_files, read_bar_files
from marketframe.sources.tables import RAW_SCHEMAS, read_table
from tests.conftest import data_root
from tests.oracle import assert_same_rows, spark_frame


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_bars_of_files_equal_bars_of_the_table(spark, scale):
    path, raw = work_path(spark, "test-files"), read_table(spark, data_root(scale), "bars_raw")
    land_bar_files(raw, path)
    files = [p for p in Path(path.removeprefix("file:")).rglob("*.csv")]
    assert len(files) == raw.select("run_id", "landed_at").distinct().count()
    assert_same_rows(spark_frame(bars_of_files(spark, path)), spark_frame(clean_bars(spark, data_root(scale)).drop("datetime_utc")),
                     keys=["market", "symbol", "timeframe", "timestamp"])


def test_any_text_comes_back(spark):
    # Made up for the test: separators, quotes, line ends of all kinds, backslashes, spaces and empty values inside fields.
    texts = ['a,b', 'say "x"', '"', 'two\nlines', 'old\r\nlines\r', '\\', '\\"', ' padded ', '\t', '#', 'é', None, ""]
    at = dt.datetime(2024, 1, 2, 3, 4, 5, 678901, tzinfo=dt.timezone.utc)
    rows = [(t, t or "s", "1m", t or "r", i, t, t, t, t, t, at) for i, t in enumerate(texts)]
    path = work_path(spark, "test-files")
    land_bar_files(spark.createDataFrame(rows, RAW_SCHEMAS["bars_raw"]), path)
    back = {r["timestamp"]: r for r in read_bar_files(spark, path).withColumn("landed_at", F.unix_micros("landed_at")).collect()}
    assert len(back) == len(rows)
    for i, text in enumerate(texts):
        assert [back[i][c] for c in RAW_CSV_COLUMNS[1:]] == [*[text or None] * 5, text or "r", text or "s", text or None, "1m"]
        assert back[i]["landed_at"] == int(at.timestamp()) * 1_000_000 + 678901


def test_files_without_a_landing_folder_use_their_modification_time(spark):
    folder = Path(work_path(spark, "test-files").removeprefix("file:"))
    folder.mkdir(parents=True)
    for name, close, changed in (("new.csv", "2", 1_704_200_000), ("old.csv", "1", 1_704_100_000)):
        (folder / name).write_text(f"1704067200000,1,3,1,{close},5,run,BTCUSDT,,1m\n1704067260000,1,3\n")
        os.utime(folder / name, (changed, changed))
    rows = bars_of_files(spark, str(folder)).collect()
    assert [tuple(r) for r in rows] == [("spot", "BTC/USDT", "1m", 1704067200000, 1.0, 3.0, 1.0, 2.0, 5.0, "run")]
