"""Fill-in-the-middle training texts: a document's middle moved to its end.

Cuts are counted in code points but made in the UTF-8 bytes, eight at a time:
a text is viewed as 64-bit words, arithmetic marks every byte that ends a code
point, and the marks of each word are counted.  The word that holds a cut is
found in the running counts, and the byte within it from its own marks.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import map_texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentages of documents that stay plain, and of the others that put the
#: suffix before the prefix.
PLAIN_SHARE, SUFFIX_FIRST_SHARE = 10, 20

ONES = np.uint64(0x0101010101010101)
HIGH = np.uint64(0x8080808080808080)


class CodePoints:
    """Places of code points in UTF-8 bytes."""

    def __init__(self, raw: bytes):
        # Byte i ends a code point if byte i + 1 does not continue one, so the
        # words start at the second byte.  The first byte of the padding ends
        # the last code point; the others continue it and so stay unmarked.
        padding = b"\0" + b"\x80" * (-len(raw) % 8)
        words = np.frombuffer(raw + padding, np.uint8)[1:].copy().view("<u8") if raw else np.empty(0, np.uint64)
        continues = (words >> np.uint64(7)) & ~(words >> np.uint64(6)) & ONES
        self._ends = continues ^ ONES
        self._totals = np.cumsum(np.bitwise_count(self._ends), dtype=np.int64)

    def __len__(self) -> int:
        return int(self._totals[-1]) if len(self._totals) else 0

    def byte_after(self, units: int) -> int:
        """The number of bytes that the first ``units`` code points take."""
        if units <= 0:
            return 0
        word = int(np.searchsorted(self._totals, units))
        left = units - (int(self._totals[word - 1]) if word else 0)
        # Each byte of the product counts the marks up to it; the subtraction
        # keeps the high bit of those that reach the wanted mark.
        with np.errstate(over="ignore"):
            upto = self._ends[word] * ONES
            reached = ((upto | HIGH) - np.uint64(left) * ONES) & HIGH
        return 8 * word + 9 - int(np.bitwise_count(reached))


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the document's id and the seed."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def transform(text: str, doc_id: int | None, seed: int) -> tuple[str, str | bytes, int, int | None, int | None]:
    """Form, new text, length, and lengths of prefix and middle, in code points."""
    raw = text.encode()
    points = CodePoints(raw)
    n = len(points)
    one, other, plain, order = draws(doc_id, seed)
    if not raw or plain % 100 >= 100 - PLAIN_SHARE or any(x in text for x in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", text, n, None, None
    low, high = sorted((one % (n + 1), other % (n + 1)))
    a, b = points.byte_after(low), points.byte_after(high)
    before, within, behind = PREFIX.encode() + raw[:a], MIDDLE.encode() + raw[a:b], SUFFIX.encode() + raw[b:]
    if order % 100 < SUFFIX_FIRST_SHARE:
        return "spm", behind + before + within, n, low, high - low
    return "psm", before + behind + within, n, low, high - low


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """One row per document: ``doc_id``, ``form``, ``output``, ``n``,
    ``prefix_chars`` and ``middle_chars``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``.  Null texts count as empty; empty texts and those
    that already hold a marker stay plain.  The cuts depend on ``doc_id`` and
    ``seed`` alone, so rows that repeat an id (a null one, too) share them as
    far as their texts are equally long.  Other columns of ``docs`` play no
    part.
    """
    fields = "form string, output string, n long, prefix_chars long, middle_chars long"
    return map_texts(docs, lambda text, doc_id: transform(text, doc_id, seed), fields, with_columns=True)


def restored(output: Column, form: Column) -> Column:
    """The original text of an ``output`` in its ``form``."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    ordered = lambda *order: F.concat(*[F.get(parts, F.lit(i)) for i in order])
    return F.when(form == "psm", ordered(1, 3, 2)).when(form == "spm", ordered(2, 3, 1)).otherwise(output)
