"""Date keys and calendar attributes.

All expressions are built-in Spark functions so they stay inside whole-stage
code generation.  Week attributes follow ISO 8601 (weeks start on Monday and
week 1 holds the year's first Thursday).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, fmt: str | None = None) -> Column:
    """Text to date.  Under ANSI mode a malformed value fails the job.

    Without a format the value must be ISO ``yyyy-MM-dd``; the strict cast is
    used.  With a format (for example ``yyyyMMdd``) ``to_date`` is used.
    """
    c = _c(c)
    return c.cast("date") if fmt is None else F.to_date(c, fmt)


def date_key(c) -> Column:
    """Date (or ISO date text) to its ``yyyyMMdd`` integer; null stays null."""
    d = _c(c).cast("date")
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key_from_date_key(c) -> Column:
    """``yyyyMMdd`` integer to the ``yyyyMM`` text of its month."""
    return F.floor(_c(c) / 100).cast("int").cast("string")


def month_number_from_date_key(c) -> Column:
    """``yyyyMMdd`` integer to a running month number (year * 12 + month - 1)."""
    k = _c(c)
    return (F.floor(k / 10000) * 12 + F.floor(k / 100) % 100 - 1).cast("int")


def date_from_key(c) -> Column:
    """``yyyyMMdd`` integer back to a date."""
    return F.to_date(_c(c).cast("string"), "yyyyMMdd")


def calendar_columns(d: Column) -> list[Column]:
    """The 28 calendar attributes of date ``d``, in the calendar's column order.

    ``ordinal_weekday_of_month`` counts how often the date's weekday has
    occurred in its month so far ("third Tuesday"); that count is
    ``(day_of_month - 1) / 7 + 1``, so no window is needed.
    """
    week_start = F.trunc(d, "week")
    quarter_start = F.trunc(d, "quarter")
    year_start = F.trunc(d, "year")
    return [
        date_key(d).alias("date_key"),
        d.alias("date_value"),
        F.dayofyear(d).cast("bigint").alias("day_of_year"),
        (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast("bigint").alias("week_key"),
        F.weekofyear(d).cast("bigint").alias("week_of_year"),
        (F.dayofweek(d) - 1).cast("bigint").alias("day_of_week"),
        (F.weekday(d) + 1).cast("bigint").alias("iso_day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        week_start.alias("first_day_of_week"),
        F.date_add(week_start, 6).alias("last_day_of_week"),
        F.date_format(d, "yyyyMM").alias("month_key"),
        F.month(d).cast("bigint").alias("month_of_year"),
        F.dayofmonth(d).cast("bigint").alias("day_of_month"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        (F.year(d) * 10 + F.quarter(d)).cast("int").alias("quarter_key"),
        F.quarter(d).cast("bigint").alias("quarter_of_year"),
        (F.datediff(d, quarter_start) + 1).cast("int").alias("day_of_quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_desc_short"),
        F.concat(F.lit("Quarter "), F.quarter(d).cast("string")).alias("quarter_desc"),
        quarter_start.alias("first_day_of_quarter"),
        F.last_day(F.add_months(quarter_start, 2)).alias("last_day_of_quarter"),
        F.year(d).cast("int").alias("year_key"),
        year_start.alias("first_day_of_year"),
        F.last_day(F.add_months(year_start, 11)).alias("last_day_of_year"),
        (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("bigint").alias("ordinal_weekday_of_month"),
    ]
