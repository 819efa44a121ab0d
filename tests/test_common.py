import pyarrow as pa
from pyspark.sql import functions as F

from marketframe.operators.common import dedupe, merge_batches, target_rows, with_lineage
from marketframe.sources.csv import BAR_CSV_COLUMNS, read_bars_csv, write_bars_csv
from marketframe.session import reuse, sparing, work_path


def test_lineage_defaults(spark):
    df = spark.createDataFrame([(1,)], "timestamp bigint")
    r = with_lineage(df, symbol="BTC/USDT", feature_schema_version="v").first()
    assert (r["symbol"], r["market"], r["timeframe"], r["run_id"], r["feature_schema_version"]) == (
        "BTC/USDT", "spot", "UNKNOWN", "manual", "v")


def test_dedupe_first_and_last(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z")], "k string, t int, v string")
    first = {r["k"]: r["v"] for r in dedupe(df, ["k"], [F.col("t")], "first").collect()}
    last = {r["k"]: r["v"] for r in dedupe(df, ["k"], [F.col("t")], "last").collect()}
    assert first == {"a": "x", "b": "z"} and last == {"a": "y", "b": "z"}


def test_merge_later_batch_wins(spark):
    a = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    b = spark.createDataFrame([("a", 9.0, "new")], "k string, v double, note string")
    got = {r["k"]: (r["v"], r["note"]) for r in merge_batches(a, b, keys=["k"]).collect()}
    assert got == {"a": (9.0, "new"), "b": (2.0, None)}


def test_target_rows_drop_warmup(spark):
    computed = spark.createDataFrame([(1,), (2,), (3,)], "t int")
    batch = spark.createDataFrame([(2,), (3,), (3,)], "t int")
    assert sorted(r["t"] for r in target_rows(computed, batch, ["t"]).collect()) == [2, 3]


def test_headerless_csv_round_trip(spark):
    rows = [(1704067200000 + i * 60000, 1.0 + i, 2.0, 0.5, 1.5, 10.0, "r", "BTC/USDT", "spot", "1m", 1.25, 0.1 / 3)
            for i in range(3)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        BAR_CSV_COLUMNS, ["bigint"] + ["double"] * 5 + ["string"] * 4 + ["double"] * 2)))
    path = work_path(spark, "csv-test")
    write_bars_csv(df, path, header=False)
    back = read_bars_csv(spark, path, header=False).select(*BAR_CSV_COLUMNS)
    assert sorted(back.collect()) == sorted(df.collect())


def test_dedupe_keeps_the_last_row_of_any_order(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 3), ("a", None), ("a", 2), ("b", 5)], "k string, v int")
    last = lambda order: {r["k"]: r["v"] for r in dedupe(rows, ["k"], [order], keep="last").collect()}
    assert last(F.col("v").desc()) == {"a": None, "b": 5} == last(F.asc_nulls_last("v"))
    assert last(F.desc_nulls_first("v")) == {"a": 1, "b": 5} and last(F.col("v")) == {"a": 3, "b": 5}


def test_sparing_steps_hand_out_few_rows(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(batch)]})

    with sparing(spark, 5):
        counted = reuse(spark.range(0, 23, 1, 1).mapInArrow(sizes, "n long"))
    assert sorted(r["n"] for r in counted.collect()) == [3, 5, 5, 5, 5] and spark.conf.get(key) == before
