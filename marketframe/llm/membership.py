"""Choosing rows by their ids without shuffling the rows.

A bitmap of the chosen ids lets a few others pass. Those are marked in a second bitmap, the chosen ids that the second one
hits by mistake in a third, and so on until no mistake is left. The first bitmap that doesn't hold an id then decides.
Only ids are shuffled to find the mistakes, and each bitmap has a fixed size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.session import reuse

MAP_BITS = 24


def _places(ids: Column | str, level: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level), ids), F.lit(1 << MAP_BITS))


def _bitmap(ids: DataFrame, level: int) -> np.ndarray:
    place = _places("id", level)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    words = ids.groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    out = np.zeros(1 << MAP_BITS - 6, np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out


def _held(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> 6] >> (places & 63)) & 1 == 1


def rows_among(rows: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """The rows whose id is in the single column of ``ids``, exactly; null ids never are."""
    context, wanted = rows.sparkSession.sparkContext, ids.toDF("id").where("id is not null").distinct()
    present = rows.select(F.col(id_col).alias("id")).where("id is not null").distinct()
    inside, outside = reuse(present.join(wanted, "id", "left_semi")), reuse(present.join(wanted, "id", "left_anti"))
    maps = []
    while not maps or not inside.isEmpty():
        bits = context.broadcast(_bitmap(inside, len(maps)))
        held = F.arrow_udf(lambda places, bits=bits: pa.array(_held(bits.value, places.to_numpy())), "boolean")
        maps.append(bits)
        inside, outside = reuse(outside.where(held(_places("id", len(maps) - 1)))), inside

    @F.arrow_udf("boolean")
    def chosen(places: pa.Array) -> pa.Array:
        table = places.flatten().to_numpy().reshape(len(places), -1)
        answer, open_rows = np.full(len(table), len(maps) % 2 == 1), np.ones(len(table), bool)
        for level, bits in enumerate(maps):
            missing = open_rows & ~_held(bits.value, table[:, level])
            answer[missing] = level % 2 == 1
            open_rows &= ~missing
        return pa.array(answer)

    return rows.where(F.col(id_col).isNotNull() & chosen(F.array(*(_places(id_col, level) for level in range(len(maps))))))
