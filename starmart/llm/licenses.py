"""License scan: exact phrases, and short notices with a few letters changed.

A notice that allows k changes is cut into k + 1 seeds.  Whatever k changes do,
one seed stays whole, so an exact search for seeds finds every place worth the
bounded-error match that then counts the changes and gives the span.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame

from starmart.llm.rows import map_texts

#: Label of each phrase that is reported wherever its words stand in a row.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening words of common notices, the label that each one adds, and the
#: letters that may be inserted, lost or replaced in it.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit-notice", 6),
    ("licensed under the apache license version 2 0", "apache-notice", 4),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd-notice", 6),
    ("licensed under the gnu general public license version", "gpl-notice", 4),
    ("this program is free software you can redistribute it and or modify it", "gpl-notice", 5),
    ("this source code form is subject to the terms of the mozilla public license", "mpl-notice", 5),
    ("this work is licensed under a creative commons attribution", "cc-notice", 4),
    ("released under the mit license", "mit-notice", 2),
]

#: Bytes of a word: ASCII letters and digits and everything beyond ASCII.
#: The rest separates words; capitals become small.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def seeds(notice: str, changes: int) -> list[tuple[int, bytes]]:
    """Offset and text of ``changes + 1`` parts of about equal length."""
    cuts = [round(i * len(notice) / (changes + 1)) for i in range(changes + 2)]
    return [(a, notice[a:b].encode()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=1)
def _search():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    owners: dict[str, list[tuple[int, int]]] = {}
    for n, (notice, _, changes) in enumerate(NOTICES):
        for offset, seed in seeds(notice, changes):
            owners.setdefault(seed.decode(), []).append((n, offset))
    for seed, places in owners.items():
        automaton.add_word(seed, (len(seed), places))
    automaton.make_automaton()
    patterns = [regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={changes}}}") for notice, _, changes in NOTICES]
    return automaton, patterns


def best_matches(pattern: regex.Pattern, text: str, windows: list[tuple[int, int]]) -> list[regex.Match]:
    """Matches that do not overlap, those with the fewest changes first.

    Each window is searched by itself.  If a better match has taken a part of
    what it found, the parts of the window on either side are searched again.
    """
    queue: list[tuple[int, int, int, int, regex.Match]] = []

    def search(low: int, high: int) -> None:
        if m := pattern.search(text, low, high):
            heappush(queue, (sum(m.fuzzy_counts), m.start(), low, high, len(queue), m))

    for low, high in windows:
        search(low, high)
    found: list[regex.Match] = []
    starts: list[int] = []
    while queue:
        _, _, low, high, _, m = heappop(queue)
        at = bisect_left(starts, m.end())
        if at and (taken := found[at - 1]).end() > m.start():
            search(low, taken.start())
            search(taken.end(), high)
        else:
            starts.insert(at, m.start())
            found.insert(at, m)
    return found


def find_notices(text: str) -> list[tuple[str, int, int, int]]:
    """(label, start, end, changes) of notices in normalised ``text``."""
    automaton, patterns = _search()
    windows: dict[int, set[int]] = {}
    for end, (length, places) in automaton.iter(text):
        for n, offset in places:
            windows.setdefault(n, set()).add(max(0, end + 1 - length - offset - NOTICES[n][2]))
    found = []
    for n, lows in windows.items():
        notice, label, changes = NOTICES[n]
        own: list[tuple[int, int]] = []
        for low in sorted(lows):
            # Seeds of one notice point to about the same place.
            if not own or low > own[-1][0] + 2 * changes:
                own.append((low, 0))
            own[-1] = (own[-1][0], low + len(notice) + 2 * changes)
        found += [(label, m.start(), m.end(), sum(m.fuzzy_counts)) for m in best_matches(patterns[n], text, own)]
    return found


def _gaps(codes: bytes, kind: str) -> np.ndarray:
    """Places of the spaces before each word."""
    return np.flatnonzero(np.frombuffer(codes, kind) == ord(" "))


def scan_text(text: str) -> tuple:
    """The fields that ``scan_licenses`` reports of one text."""
    words = text.encode().translate(LETTERS).split()
    joined = b" " + b" ".join(words) + b" "
    places = []
    gaps = _gaps(joined, "u1") if b" license " in joined else None
    for phrase, label in PHRASES.items() if b" license " in joined else ():
        at = joined.find(b" " + phrase.encode() + b" ")
        while at >= 0:
            places.append({"label": label, "first_word": int(np.searchsorted(gaps, at))})
            at = joined.find(b" " + phrase.encode() + b" ", at + 1)
    plain = joined.decode()
    notices = []
    found = find_notices(plain)
    gaps = _gaps(plain.encode("utf-32-le"), "<u4") if found else None
    for label, start, end, changes in found:
        first, last = (max(0, int(x) - 1) for x in np.searchsorted(gaps, [start + 1, end]))
        notices.append({"label": label, "first_word": first, "last_word": last, "changes": changes, "letters": end - start})
    return len(words), sorted(places, key=lambda x: (x["first_word"], x["label"])), sorted(notices, key=lambda x: (x["first_word"], x["label"]))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``phrases`` (label and
    first word) and ``notices`` (label, first and last word, changes, letters).

    Words are runs of ASCII letters, digits and characters beyond ASCII, in
    lower case.  Null and empty texts have none, repeated rows are reported
    each, and other columns of ``docs`` play no part.
    """
    fields = (
        "n_words long, phrases array<struct<label: string, first_word: long>>, "
        "notices array<struct<label: string, first_word: long, last_word: long, changes: long, letters: long>>"
    )
    return map_texts(docs, scan_text, fields)
