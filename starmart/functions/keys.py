"""Hashed surrogate keys.

A key is the lower-case hex MD5 of its parts rendered as text and joined by
``-``.  A null part is written as a fixed marker so that null and the empty
string hash differently.  Only integers and strings should be hashed: Spark
renders large doubles in scientific notation, which other engines do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a null part inside a surrogate key; it must match the
# marker used by the warehouse's existing keys so that keys stay comparable.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def _as_column(part) -> Column:
    if isinstance(part, Column):
        return part
    if isinstance(part, str):
        return F.col(part)
    return F.lit(part)


def packed(key) -> Column:
    """A hashed key as its 16 bytes, which shuffle in half the space of its
    text and sort alike."""
    return F.unhex(_as_column(key))


def unpacked(key) -> Column:
    """The text of a ``packed`` key."""
    return F.lower(F.hex(_as_column(key)))


def surrogate_key(*parts) -> Column:
    """MD5 key of ``parts`` (column names, Columns or Python literals).

    ``concat_ws`` would silently skip nulls, so every part is coalesced to the
    marker first.  The separator is not escaped: ("a-b", "c") and ("a", "b-c")
    give the same key, exactly as the existing keys do.
    """
    if not parts:
        raise ValueError("surrogate_key needs at least one part")
    texts = [F.coalesce(_as_column(p).cast("string"), F.lit(NULL_MARKER)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))
