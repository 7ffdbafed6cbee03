"""Data-quality checks.

Each check returns the violating rows (or groups); an empty result passes.
Value checks let nulls pass.  ``quality_report`` evaluates a whole list of
checks with one aggregation pass per table for the row-level checks and one
grouping per uniqueness check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# -- single checks -------------------------------------------------------
def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values that occur more than once, with ``occurrences``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-null values outside ``values`` (exact comparison), with ``rows``."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; a null outcome passes."""
    return df.where(~predicate)


def check_in_range(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Rows whose value lies below ``lo`` or above ``hi``; bounds and null pass."""
    return df.where((F.col(column) < lo) | (F.col(column) > hi))


def commission_null_iff_direct_violation(agent: str = "sales_agent_key", rate: str = "commissionpct") -> Column:
    """Direct sale (agent 0) with a rate, or a listed agent without one.
    A null agent (an unlisted reseller) passes."""
    a, r = F.col(agent), F.col(rate)
    return ((a == 0) & r.isNotNull()) | ((a != 0) & r.isNull())


def check_null_iff(df: DataFrame, violation: Column) -> DataFrame:
    return df.where(F.coalesce(violation, F.lit(False)))


def check_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One key (nulls forming a group) that occurs more than once, with ``n``.

    Which repeated key is returned is left open; the smallest is taken.
    """
    keys = list(keys)
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return repeated.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(1)


def check_positive(df: DataFrame, column: str) -> DataFrame:
    """Rows with ``column`` at or below zero; zero fails, null passes."""
    return df.where(F.col(column) <= 0)


# -- the report ----------------------------------------------------------
@dataclass(frozen=True)
class RowCheck:
    """A check counted row by row: ``violation`` is true on a failing row."""

    table: str
    name: str
    violation: Column


@dataclass(frozen=True)
class UniqueCheck:
    """Distinct non-null values of ``column`` occurring more than once."""

    table: str
    column: str

    @property
    def name(self) -> str:
        return f"unique_{self.column}"


@dataclass(frozen=True)
class AcceptedValuesCheck:
    """Distinct non-null values of ``column`` outside ``values``."""

    table: str
    column: str
    values: tuple

    @property
    def name(self) -> str:
        return f"accepted_values_{self.column}"


@dataclass(frozen=True)
class GrainCheck:
    """1 if any key (nulls forming a group) repeats, else 0."""

    table: str
    keys: tuple
    name: str = "grain"


def not_null(table: str, column: str) -> RowCheck:
    return RowCheck(table, f"not_null_{column}", F.col(column).isNull())


REPORT_SCHEMA = "table_name string, check_name string, failures bigint"


def quality_report(tables: dict[str, DataFrame], checks: Sequence) -> DataFrame:
    """One row per check: (table_name, check_name, failures).

    Row checks of one table share a single aggregation; each uniqueness,
    accepted-values and grain check is one grouping.  Nothing is collected:
    the parts are unioned into one DataFrame.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[RowCheck]] = {}
    for chk in checks:
        if isinstance(chk, RowCheck):
            by_table.setdefault(chk.table, []).append(chk)
    for table, row_checks in by_table.items():
        agg = tables[table].agg(
            *[F.count_if(F.coalesce(c.violation, F.lit(False))).alias(f"c{i}") for i, c in enumerate(row_checks)]
        )
        stack = ", ".join(f"'{c.name}', c{i}" for i, c in enumerate(row_checks))
        parts.append(
            agg.selectExpr(f"stack({len(row_checks)}, {stack}) as (check_name, failures)").select(
                F.lit(table).alias("table_name"), "check_name", F.col("failures").cast("bigint")
            )
        )
    # One grouping per (table, columns), shared by the uniqueness and grain
    # checks of the same key (Spark reuses the identical exchange).
    groupings: dict[tuple, DataFrame] = {}

    def counted(table: str, cols: tuple) -> DataFrame:
        if (table, cols) not in groupings:
            groupings[(table, cols)] = tables[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        return groupings[(table, cols)]

    for chk in checks:
        df = tables.get(chk.table)
        if isinstance(chk, UniqueCheck):
            counts = counted(chk.table, (chk.column,))
            repeated = counts.where(F.col(chk.column).isNotNull() & (F.col("n") > 1))
            failures = repeated.agg(F.count(F.lit(1)).alias("failures"))
        elif isinstance(chk, AcceptedValuesCheck):
            failures = check_accepted_values(df, chk.column, chk.values).agg(F.count(F.lit(1)).alias("failures"))
        elif isinstance(chk, GrainCheck):
            counts = counted(chk.table, tuple(chk.keys))
            failures = counts.agg(F.when(F.max("n") > 1, 1).otherwise(0).alias("failures"))
        else:
            continue
        parts.append(
            failures.select(
                F.lit(chk.table).alias("table_name"), F.lit(chk.name).alias("check_name"),
                F.col("failures").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
