"""Rule-based text quality: a table of thresholds compiled into one projection.

All measures are built-in column expressions over the whole text, so the rules
run inside the scan, without a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listpanel.sources.tables import table_path


@dataclass(frozen=True)
class Threshold:
    """A text passes when ``low <= measure / per <= high``; a bound of None does not apply."""

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None


#: Rules of the base verdict.
BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", low=50),
    Threshold("repetitive", "n_repeat_words", "n_words", high=0.5),
)
#: Further rules: length, symbol, stop-word and line ratios.
THRESHOLDS = (
    Threshold("odd_word_length", "word_chars", "n_words", low=2, high=15),
    Threshold("symbols", "n_symbols", "n_words", high=0.3),
    Threshold("few_stop_words", "n_stop_words", "n_words", low=0.02),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
)
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "be", "by", "on", "as", "at", "this", "are", "or", "an", "from", "a",
    "de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "que", "est", "pour", "dans", "qui", "par", "au", "pas", "sur",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine",
    "el", "los", "y", "del", "se", "las", "por", "con", "no", "una", "su", "para", "es", "al", "lo",
)
SPACES = " \t\n\x0b\x0c\r"
_SPACE_RUN = r"[\x20\x09-\x0D]+"
#: Measures by what they are read from.
MEASURES = {
    "words": ("n_words", "n_repeat_words", "n_stop_words"),
    "lines": ("n_lines", "n_dup_lines"),
    "characters": ("word_chars", "n_symbols"),
}


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _words_in_repeated_windows(words: Column, size: int = 3) -> Column:
    """Words inside any run of ``size`` words that the text holds twice or more."""

    def of_words(hashes: Column) -> Column:
        following = [lambda i, k=k: F.get(hashes, i + k) for k in range(1, size)]
        windows = F.transform(F.slice(hashes, 1, F.size(hashes) - (size - 1)), lambda h, i: F.xxhash64(h, *[f(i) for f in following]))
        return _let(windows, of_windows)

    def of_windows(windows: Column) -> Column:
        # Most texts repeat no window, which sorting plain numbers shows quickly.
        repeats = _let(F.sort_array(windows), lambda s: F.exists(F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: a == b), lambda same: same))
        return F.when(repeats, covered_by_repeats(windows)).otherwise(F.lit(0))

    def covered_by_repeats(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            # Sorted by content, the copies of a window are neighbours.
            repeated = F.filter(s, lambda w, i: (w["h"] == F.get(s, i - 1)["h"]) | (w["h"] == F.get(s, i + 1)["h"]))
            return _let(F.sort_array(F.transform(repeated, lambda w: w["i"])), covered)

        return _let(placed, starts)

    def covered(starts: Column) -> Column:
        # Each start covers the words up to the next start, `size` at most.
        gaps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(F.coalesce(b - a, F.lit(size)), F.lit(size)))
        return F.aggregate(gaps, F.lit(0), lambda total, g: total + g)

    return F.when(F.size(words) < size, F.lit(0)).otherwise(_let(F.transform(words, lambda w: F.xxhash64(w)), of_words))


def measures(text: Column) -> Column:
    """A struct of every measure of a text column; a null text measures as an empty one.

    Words are separated by spaces and the control characters tab to carriage
    return; lines are separated by newlines and count when they hold a word.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, _SPACE_RUN), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            _words_in_repeated_windows(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(*dict.fromkeys(STOP_WORDS)))).cast("long").alias("n_stop_words"),
        )

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))

    def count(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")).cast("long")

    characters = F.struct(count(_SPACE_RUN).alias("word_chars"), count(r"[^#*$%&|<>]+").alias("n_symbols"))
    groups = F.struct(_let(words, of_words).alias("words"), _let(lines, of_lines).alias("lines"), characters.alias("characters"))
    # Bound as a whole, so that reading one measure doesn't compute its group again.
    return _let(groups, lambda g: F.struct(*[g[group][m].alias(m) for group, names in MEASURES.items() for m in names]))


def breaks(rule: Threshold, measured: Column) -> Column:
    """Whether a row's measures break a rule; a ratio over nothing breaks none."""
    value = measured[rule.measure].cast("double")
    if rule.per:
        value = value / F.nullif(measured[rule.per], F.lit(0))
    broken = F.lit(False)
    if rule.low is not None:
        broken = broken | (value < rule.low)
    if rule.high is not None:
        broken = broken | (value > rule.high)
    return F.coalesce(broken, F.lit(False))


def with_quality(docs: DataFrame, thresholds=(*BASE_THRESHOLDS, *THRESHOLDS), out: str = "quality") -> DataFrame:
    """Add a struct column ``out``: every measure, ``failed`` (names of broken rules) and ``kept``.

    A column already named ``out`` is replaced; all others pass through.
    """
    def judged(m: Column) -> Column:
        failed = F.filter(F.array(*[F.when(breaks(t, m), F.lit(t.name)) for t in thresholds]), lambda x: x.isNotNull())
        return F.struct(*[m[k].alias(k) for names in MEASURES.values() for k in names], failed.alias("failed"), (F.size(failed) == 0).alias("kept"))

    return docs.withColumn(out, _let(measures(F.col("text")), judged))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows whose text breaks no rule, with the columns of ``docs``."""
    judged = with_quality(docs.select(F.struct("*").alias("row"), "text"))
    return judged.where(F.col("quality.kept")).select("row.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    base = F.exists(F.col("quality.failed"), lambda x: x.isin(*[t.name for t in BASE_THRESHOLDS]))
    return with_quality(docs).select(
        "doc_id",
        *[f"quality.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base.alias("base_failed"),
        "quality.kept",
        "quality.n_stop_words",
        "quality.n_lines",
        F.array_join("quality.failed", ",").alias("broken_rules"),
    )
