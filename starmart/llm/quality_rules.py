"""Quality rules: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import SPACES, WORD

#: Common words of the languages below, in lower case.
STOP_WORDS = """
the of and to in is that it for was with as on are be this by at or from
der die das und ist in den von zu mit sich auf für nicht ein eine im des dem
le la les de des et en un une du est que qui dans pour au pas sur plus
el los las y en que del se por con para su al lo como más una no es
""".split()

#: Labels of English, German, French and Spanish, with or without a region.
LISTED = r"^(?i)(en|de|fr|es)([-_]|$)"

#: Letters and marks of scripts that write no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}ー\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
UNSPACED_WORD = 4

WINDOW = 8  # words that count as a repeated passage


class Rule(NamedTuple):
    """A document fails if ``measure`` by ``per`` lies outside [least, most]."""

    name: str
    measure: str
    per: str = "1"
    least: float | None = None
    most: float | None = None


#: Fails of the first two are kept apart as the base verdict.
BASE_RULES = [
    Rule("few words", "n_words", least=20),
    Rule("repeated passages", "100 * n_repeat_words", per="n_words", most=30),
]
RULES = [
    Rule("word length", "word_chars", per="n_words", least=2.5, most=12),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("stop words", "n_stop_words", per="n_words", least=0.02),
    Rule("repeated lines", "n_dup_lines", per="n_lines", most=0.4),
    Rule("one word over and over", "n_distinct_words", per="sqrt(n_words)", least=2.5),
]


def failed(rules: list[Rule]) -> Column:
    """Names of the rules that a row of measures fails."""
    fails = []
    for rule in rules:
        value = F.try_divide(F.expr(rule.measure), F.expr(rule.per))
        outside = F.lit(False)
        if rule.least is not None:
            outside |= value < rule.least
        if rule.most is not None:
            outside |= value > rule.most
        fails.append(F.when(outside, F.lit(rule.name)))
    return F.array_compact(F.array(*fails))


def _repeated_words() -> Column:
    """Words inside windows that occur twice or more.

    Sorting windows by hash puts equal ones side by side; the sum then counts
    each word once, however many of those windows hold it.
    """
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    following = F.slice(placed, F.lit(2), F.size("windows"))
    twins = F.zip_with(placed, following, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.array_sort(F.array_distinct(F.flatten(F.array_compact(twins))))
    steps = F.zip_with(starts, F.slice(starts, F.lit(2), F.size("windows")), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(steps, F.lit(0), lambda total, step: total + step)
    return F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0)).otherwise(total)


def measure(docs: DataFrame, text: str = "text", *columns: str) -> DataFrame:
    """``columns`` and the measures that rules may use, one row per document.

    A null text has no words; its ratios are null and fail no rule but the
    one on the number of words.  Stop words are null, too, where the language
    in ``lang`` has no list of them.  A text without a label is taken to have
    one if most of its characters are Latin letters.
    """
    label = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    split = docs.select(*columns, F.coalesce(F.col(text), F.lit("")).alias("text"), label.rlike(LISTED).alias("listed"))
    split = split.select(
        *columns,
        "text",
        F.coalesce("listed", 2 * F.regexp_count("text", F.lit(r"\p{IsLatin}")) > F.length(F.regexp_replace("text", SPACES, ""))).alias("listed"),
        F.array_remove(F.split("text", SPACES), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    window = lambda i: F.xxhash64(F.slice("words", i, F.lit(WINDOW)))
    hashed = split.withColumn(
        "windows", F.when(F.size("words") >= WINDOW, F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), window)).otherwise(F.array().cast("array<bigint>"))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(),
        "n_stop_words": F.when(F.col("listed"), F.size(F.filter("words", lambda w: F.lower(w).isin(*sorted(set(STOP_WORDS)))))),
        "n_distinct_words": F.size(F.array_distinct("words")),
    }
    # One record expanded to columns: a filter on measures stays above it,
    # whereas pushed down it would repeat all of this for each comparison.
    return hashed.select(*columns, F.inline(F.array(F.struct(*[c.cast("long").alias(n) for n, c in counts.items()]))))


def judge(measured: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed``, ``failed`` rules and ``kept``."""
    judged = measured.select("*", failed(BASE_RULES).alias("base_fails"), failed(RULES).alias("fails"))
    base_failed = F.size("base_fails") > 0
    return judged.select(
        *measured.columns, base_failed.alias("base_failed"), F.concat("base_fails", "fails").alias("failed"), (~base_failed & (F.size("fails") == 0)).alias("kept")
    )


def spaced(text: Column) -> Column:
    """``text`` with runs of letters from scripts that write no spaces cut to
    the length of a word, so that word rules can judge it."""
    cut = F.regexp_replace(text, f"({UNSPACED}{{1,{UNSPACED_WORD}}})", "$1 ")
    return F.when(F.octet_length(text) > F.length(text), cut).otherwise(text)


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that fail a rule, columns unchanged.

    Chinese, Japanese, Thai and other texts without spaces count every few
    letters as a word.  Null and empty texts fail; repeated rows are judged
    each.
    """
    label = [c for c in docs.columns if c == "lang"]
    judged = judge(measure(docs.select(F.struct("*").alias("doc"), spaced(F.col("text")).alias("text_"), *label), "text_", "doc"))
    return judged.where("kept").select("doc.*")
