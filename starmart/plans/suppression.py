"""People who asked to be forgotten, kept out of everything that is stored.

The list itself names nobody: it holds digests of normal emails and the ids of
direct customers.  Every load drops these people from the raw tables before
they are written, so a source that still names them brings none of them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import normal_email
from starmart.operators.relational import bounded_broadcast
from starmart.plans.schemas import CUSTOMER_ATTRIBUTES
from starmart.sources.store import TableStore

ERASED = ("control", "erased_people")
ERASED_SCHEMA = "kind string, value string"


def email_digest(column: str):
    """Digest of an email without regard to case and surrounding blanks."""
    return F.sha2(normal_email(column), 256)


def erased_people(store: TableStore) -> DataFrame | None:
    """The stored list of (kind, value), or None if nobody was erased yet."""
    return store.read_or_none(*ERASED)


def _marked(df: DataFrame, value, erased: DataFrame, kind: str) -> DataFrame:
    """``df`` with ``__erased``: true where ``value`` is on the list."""
    listed = erased.where(F.col("kind") == kind).select(F.col("value").alias("__listed")).distinct()
    listed = bounded_broadcast(listed)
    return df.join(listed, value == F.col("__listed"), "left").withColumn("__erased", F.col("__listed").isNotNull()).drop("__listed")


def listed_customers(customers: DataFrame, erased: DataFrame) -> DataFrame:
    """Ids of direct customers whose email is on the list, as list rows."""
    found = _marked(customers, email_digest("email"), erased, "email").where("__erased")
    return found.select(F.lit("customer").alias("kind"), F.col("customer_id").cast("string").alias("value")).distinct()


def without_erased(name: str, raw: DataFrame, erased: DataFrame | None) -> DataFrame:
    """Raw table ``name`` as if its source had never named the listed people.

    Customers rows go, direct sales lose their customer id and feed sales all
    customer fields.  No sale is dropped.
    """
    if erased is None or name not in ("customers", "direct_sales", "reseller_flat_sales", "reseller_nested_sales"):
        return raw
    if name == "customers":
        kept = _marked(raw, F.col("customer_id").cast("string"), erased, "customer").where("not __erased").select(*raw.columns)
        return _marked(kept, email_digest("email"), erased, "email").where("not __erased").select(*raw.columns)
    if name == "direct_sales":
        marked, emptied = _marked(raw, F.col("customer_id").cast("string"), erased, "customer"), ["customer_id"]
    else:
        marked, emptied = _marked(raw, email_digest("customer_email"), erased, "email"), CUSTOMER_ATTRIBUTES
    return marked.select(*[F.when(~F.col("__erased"), F.col(c)).alias(c) if c in emptied else F.col(c) for c in raw.columns])
