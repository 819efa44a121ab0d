"""Symbol and identifier expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketframe.functions.numbers import as_column

# Quote currency every symbol is quoted in; futures symbols carry it again as the settle suffix.
QUOTE = "USDT"
SETTLE_SUFFIX = ":USDT"


def market_or_spot(market) -> Column:
    """A missing market means the spot market."""
    return F.coalesce(as_column(market), F.lit("spot"))


def canonical_symbol(symbol, market) -> Column:
    """Canonical form ``BASE/USDT`` (spot) or ``BASE/USDT:USDT`` (usdm).

    Upper case, spaces removed, a '/' inserted before the final USDT of the
    base part when missing, and the settle suffix added on usdm symbols that
    have no ':'.
    """
    s = F.upper(F.regexp_replace(as_column(symbol), r"\s+", ""))
    with_slash = F.when(
        ~s.contains("/"), F.regexp_replace(s, r"^([^:]*?)(USDT)((:.*)?)$", "$1/$2$3")
    ).otherwise(s)
    mkt = market_or_spot(market)
    return F.when((mkt == "usdm") & ~with_slash.contains(":"), F.concat(with_slash, F.lit(SETTLE_SUFFIX))).otherwise(with_slash)


def path_symbol(symbol) -> Column:
    """Symbol with '/', ':' and spaces removed, safe in paths and run ids."""
    return F.regexp_replace(as_column(symbol), r"[/: ]", "")


def bare_symbol(symbol) -> Column:
    """Symbol with '/' and the ':USDT' settle suffix removed, upper case (``BTCUSDT``)."""
    s = F.upper(as_column(symbol))
    return F.regexp_replace(F.regexp_replace(s, r":USDT$", ""), "/", "")


def run_prefix(symbol, market, timeframe) -> Column:
    """``SYMBOL[_MARKET]_tf``: the market is omitted for spot."""
    mkt = market_or_spot(market)
    return F.concat_ws(
        "_",
        path_symbol(symbol),
        F.when(mkt != "spot", F.upper(mkt)),
        as_column(timeframe),
    )
