"""The calendar dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_columns

# Default calendar bounds; the end is excluded.
DEFAULT_START = dt.date(2015, 1, 1)
DEFAULT_END = dt.date(2030, 12, 31)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` up to, but excluding, ``end``."""
    days = (end - start).days
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("d")
    )


def dim_date(spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """The 28-column calendar for ``[start, end)``."""
    return date_spine(spark, start, end).select(*calendar_columns(F.col("d")))


def year_bounds_of(dates: DataFrame, column: str = "d"):
    """January 1 of the earliest year and of the year after the latest, over a
    column of dates (nulls ignored).  One row reaches the driver."""
    row = dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row.lo is None:
        return None
    return dt.date(row.lo.year, 1, 1), dt.date(row.hi.year + 1, 1, 1)
