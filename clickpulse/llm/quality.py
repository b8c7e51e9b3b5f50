"""Quality rules: a table of thresholds compiled into one projection.

Every metric is a Spark SQL expression over one text, so the filter runs inside
the scan stage: no shuffle, no user function, and one pass whatever the number
of rules.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sources.tables import read_table

#: ASCII white space, which alone separates words.
SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]+"
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "on", "are", "as", "with", "be", "by", "this",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "dans", "en", "pour", "par", "sur",
    "der", "die", "das", "und", "von", "zu", "den", "mit", "ist", "im", "nicht", "ein", "eine", "auf", "für",
    "el", "los", "las", "y", "se", "del", "no", "con", "una", "su", "para", "al", "lo",
)


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words", "n_lines")


class Rule(NamedTuple):
    """A text passes if ``low <= metric <= high``; an open end is None."""

    metric: str
    low: float | None = None
    high: float | None = None


#: Texts below fifty words, or made mostly of repeated phrases, are never kept.
BASE_RULES = (Rule("n_words", low=50), Rule("repeat_ratio", high=0.5))
#: Limits for running prose in the languages of ``STOP_WORDS``.
PROSE_RULES = (
    Rule("mean_word_length", low=2, high=12),
    Rule("symbol_ratio", high=0.1),
    Rule("stop_word_ratio", low=0.05),
    Rule("dup_line_ratio", high=0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \t-\r]+"))


def _dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _repeat_words(words: Column, width: int = 3) -> Column:
    """Words inside windows of ``width`` words that occur twice or more in the text.

    Windows are compared by a 64-bit hash: sorted by it, equal ones stand side by
    side, and the positions that remain are added up without their overlaps.
    """
    starts = F.sequence(F.lit(0), F.size(words) - width)
    windows = F.sort_array(F.transform(starts, lambda i: F.struct(
        F.xxhash64(*(F.get(words, i + k) for k in range(width))).alias("hash"), i.alias("at"))))

    def repeated(w: Column) -> Column:
        def twin(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(w, i - 1)["hash"] == x["hash"], F.lit(False)) | F.coalesce(
                F.get(w, i + 1)["hash"] == x["hash"], F.lit(False))

        return F.sort_array(F.transform(F.filter(w, twin), lambda x: x["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - x, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return F.when(F.size(words) < width, 0).otherwise(_let(_let(windows, repeated), covered))


def _passes(rules: Sequence[Rule], metrics: dict[str, Column]) -> Column:
    """All ``rules`` as one condition."""
    met = F.lit(True)
    for rule in rules:
        value = metrics[rule.metric]
        if rule.low is not None:
            met = met & (value >= rule.low)
        if rule.high is not None:
            met = met & (value <= rule.high)
    return met


def quality(text: Column, rules: Sequence[Rule] = PROSE_RULES) -> Column:
    """Counts and verdict of one text as a struct.

    Its fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``n_stop_words``, ``n_lines`` (all long), ``base_failed``
    (a rule of ``BASE_RULES`` is broken) and ``kept`` (no rule is broken).  A null
    text has no words and fails, like an empty one.  Rules may use the counts and
    ``mean_word_length``, ``symbol_ratio``, ``stop_word_ratio`` and
    ``repeat_ratio`` (each per word) and ``dup_line_ratio`` (per line).

    Each step is bound to a name inside the expression, so a filter on the
    verdict stays one evaluation however the optimizer moves it.
    """
    body = F.coalesce(text, F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(*(value.cast("long").alias(name) for name, value in {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, "")),
            "n_dup_lines": _dup_lines(text),
            "n_repeat_words": _repeat_words(words),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))),
            "n_lines": F.size(F.split(body, "\n")),
        }.items()))

    def verdict(n: Column) -> Column:
        n_words = F.greatest(n["n_words"], F.lit(1))
        metrics = {name: n[name] for name in COUNTS} | {
            "mean_word_length": n["word_chars"] / n_words,
            "symbol_ratio": n["n_symbols"] / n_words,
            "stop_word_ratio": n["n_stop_words"] / n_words,
            "repeat_ratio": n["n_repeat_words"] / n_words,
            "dup_line_ratio": n["n_dup_lines"] / n["n_lines"],
        }
        base = _passes(BASE_RULES, metrics)
        return F.struct(*(n[name].alias(name) for name in COUNTS), (~base).alias("base_failed"),
                        (base & _passes(rules, metrics)).alias("kept"))

    return _let(_let(_words(text), counts), verdict)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document: which are prose worth training on."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", quality(F.col("text")).alias("quality")).select("doc_id", *(
        f"quality.{c}" for c in (*COUNTS[:5], "base_failed", "kept")))
