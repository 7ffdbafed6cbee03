"""Language shares of documents that may mix languages.

Character trigrams of labelled texts give each language a distribution.  For
one document, expectation-maximisation estimates which share of its trigrams
each language of a set explains.  The language that gains most likelihood joins
the set next, as long as it gains more than the penalty for another parameter.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.rows import TEXTS_AT_ONCE, map_texts, with_package

UNKNOWN = "und"
FEATURES = 1 << 16
STEPS = 12
SMOOTHING = 0.5
#: Trigrams overlap and repeat, so each counts as this much evidence.
EVIDENCE = 1 / 3


class Model(NamedTuple):
    languages: list[str]
    chances: np.ndarray  # of each trigram (rows) in each language (columns)


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of the lower-case text and how often each occurs."""
    letters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    mixed = (letters[:-2] * np.uint32(0x9E3779B1)) ^ (letters[1:-1] * np.uint32(0x85EBCA6B)) ^ (letters[2:] * np.uint32(0xC2B2AE35))
    counts = np.bincount((mixed ^ (mixed >> np.uint32(16))) & np.uint32(FEATURES - 1), minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found]


def fit(labelled: DataFrame) -> Model:
    """Learn from every row of ``labelled`` (``text`` and ``lang``, not null).

    Each task sums its own trigrams; Spark adds the sums up.  What reaches
    the driver is one row per language and trigram, however many texts.
    """

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    own = totals.setdefault(lang, np.zeros(FEATURES, "i8"))
                    found, counts = trigrams(text)
                    own[found] += counts
        for lang, own in totals.items():
            found = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int64()), pa.array(own[found])], names=["lang", "trigram", "n"])

    known = labelled.where("lang is not null and text is not null").select("lang", "text")
    sums = with_package(known).mapInArrow(count, "lang string, trigram long, n long").groupBy("lang", "trigram").sum("n").toArrow()
    languages = sorted(set(sums.column(0).to_pylist()))
    counts = np.full((FEATURES, len(languages)), SMOOTHING)
    order = {lang: i for i, lang in enumerate(languages)}
    counts[sums.column(1).to_numpy(), [order[x] for x in sums.column(0).to_pylist()]] += sums.column(2).to_numpy()
    return Model(languages, counts / counts.sum(axis=0))


def _shares(chances: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """The languages' shares that explain ``counts`` best, and the log likelihood."""
    shares = np.full(chances.shape[1], 1 / chances.shape[1])
    total = counts.sum()
    for _ in range(STEPS):
        explained = chances @ shares
        shares *= (counts / explained) @ chances / total
    return shares, float(counts @ np.log(chances @ shares))


def proportions(text: str, model: Model) -> dict[str, float]:
    """Share of each language of the chosen set; empty if there is no letter."""
    if not model.languages or not any(map(str.isalpha, text)):
        return {}
    found, counts = trigrams(text)
    counts = counts * EVIDENCE
    chances = model.chances[found]
    alone = counts @ np.log(chances)
    chosen = [int(np.argmax(alone))]
    shares, best = np.ones(1), float(alone[chosen[0]])
    penalty = np.log(max(2.0, counts.sum()))
    while others := [i for i in range(len(alone)) if i not in chosen]:
        tried = [(*_shares(chances[:, [*chosen, i]], counts), i) for i in others]
        more, likelihood, joins = max(tried, key=lambda x: x[1])
        if likelihood - best <= penalty:
            break
        chosen, shares, best = [*chosen, joins], more, likelihood
    return {model.languages[i]: float(s) for i, s in zip(chosen, shares, strict=True)}


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, its ``score`` (share)
    and the ``shares`` of all languages found.

    Null texts and texts without a letter are ``und`` with score 0.  Repeated
    rows are judged each; other columns of ``docs`` play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(text: str) -> tuple:
        shares = proportions(text, shared.value)
        lang = max(shares, key=shares.get, default=UNKNOWN)
        return lang, min(1.0, shares.get(lang, 0.0)), list(shares.items())

    return map_texts(docs, judge, "lang_pred string, score double, shares map<string, double>")
