from pyspark.sql import functions as F

from marketframe.llm import membership
from marketframe.llm.membership import rows_among


def test_rows_are_chosen_exactly_however_small_the_bitmaps(spark, monkeypatch):
    monkeypatch.setattr(membership, "MAP_BITS", 11)
    rows = spark.range(6000).select(F.when(F.col("id") % 100 > 0, F.col("id")).alias("id"), F.lit("x").alias("text"))
    wanted = [i for i in range(6000) if i * i % 7 == 2] + [None, 9999]
    found = rows_among(rows.union(rows.where("id < 50")), "id", spark.createDataFrame([(i,) for i in wanted], "doc long"))
    expected = [i for i in wanted[:-2] if i % 100]
    assert sorted(r["id"] for r in found.collect()) == sorted(expected + [i for i in expected if i < 50])


def test_no_ids_and_no_rows(spark):
    rows, none = spark.range(3), spark.range(0)
    assert rows_among(rows, "id", none).collect() == [] == rows_among(none, "id", rows).collect()
    assert rows_among(rows, "id", rows).count() == 3
