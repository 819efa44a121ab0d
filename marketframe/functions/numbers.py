"""Number parsing: landed text to doubles with bad values as null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c) -> Column:
    """Text or number to double; unparsable text and NaN become null.

    ``try_cast`` accepts what Spark accepts for a double ('1e3', ' 5 ',
    'NaN', 'Infinity'); NaN is then folded into null so that comparisons such
    as ``price > 0`` never pass on it.
    """
    value = as_column(c).try_cast("double")
    return F.nanvl(value, F.lit(None).cast("double"))


def nan_to_null(c) -> Column:
    value = as_column(c)
    return F.nanvl(value, F.lit(None).cast("double"))
