"""Text normalisation used to match people across feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_email(c) -> Column:
    """Email without leading and trailing blanks, case-folded; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def folded(c) -> Column:
    """Name text trimmed and case-folded, for near-match diagnostics."""
    return normal_email(c)
