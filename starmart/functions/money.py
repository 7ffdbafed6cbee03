"""Money handling.

Reseller amounts are stored as ``decimal(18,3)``; direct amounts stay the
unrounded doubles of the feed.  Report totals are summed as decimals, which
makes them exact and independent of partitioning and summation order, and
only then rounded and turned back into doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,3)"
# Wide enough for the sum of any realistic number of amounts, with ten
# fractional digits so that unrounded doubles keep their value when summed.
SUM_TYPE = "decimal(28,10)"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """Round to 3 decimals as ``decimal(18,3)``.  A bare ``decimal`` would be
    ``decimal(10,0)`` in Spark and round 4.6 to 5."""
    return _c(c).cast(MONEY_TYPE)


def commission(rate, amount) -> Column:
    """Rate times the rounded amount, as an unrounded double; null without a rate."""
    return (_c(rate) * money(amount)).cast("double")


def round_money(c, digits: int = 2) -> Column:
    """Round a decimal or double to ``digits`` places and return a double."""
    return F.round(_c(c).cast(SUM_TYPE), digits).cast("double")


def money_sum(c, digits: int = 2) -> Column:
    """Exact decimal sum rounded to ``digits`` places, as a double; null when
    every input is null."""
    return F.round(F.sum(_c(c).cast(SUM_TYPE)), digits).cast("double")
