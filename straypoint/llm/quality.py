"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in column expression, so a text is judged inside the
JVM while it is scanned; nothing is shuffled.

Defined results: a null text counts as empty; an empty text has no words and
fails; equal texts get equal verdicts; columns besides id and text are ignored
by ``quality_report`` and passed through by ``keep_good``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .columns import documents, let, words_of

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Frequent function words of the languages the corpus holds.
STOP_WORDS = (
    # English
    "the", "and", "of", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "are",
    "this", "by", "from", "be", "or", "an", "at", "which", "not", "have", "a", "his", "they",
    # German
    "der", "die", "das", "und", "ist", "von", "zu", "den", "mit", "ein", "eine", "des", "im",
    "auf", "nicht", "sich", "für", "dem", "auch", "als",
    # French
    "le", "la", "les", "et", "un", "une", "est", "que", "qui", "dans", "pour", "sur", "par",
    "du", "au", "pas", "avec", "ce", "il", "elle",
    # Spanish
    "el", "los", "las", "y", "en", "de", "se", "con", "por", "una", "no", "para", "su", "al", "lo",
)


@dataclass(frozen=True)
class Rule:
    """Texts of ``from_words`` words or more whose ``measure`` lies outside
    [``least``, ``most``] are rejected; in shorter ones the share says little."""

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


RULES = (
    Rule("word_length", least=2.0, most=15.0),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.05, from_words=40),
    Rule("repeated_line_share", most=0.5),
)


def _repeated_words(words: Column) -> Column:
    """Words inside runs of ``WINDOW`` words that occur twice or more in the text.

    Runs are compared by 64-bit hashes.  Only texts with a repeated run are
    sorted: equal runs become neighbours, and the words that the repeated
    runs cover are counted from the distances between their starts.
    """

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, s: total + s)

    def in_order(runs: Column) -> Column:
        ranked = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        twins = let(ranked, lambda r: F.filter(r, lambda e, i: F.coalesce(
            e["h"] == F.get(r, i - 1)["h"], F.lit(False)) | F.coalesce(
            e["h"] == F.get(r, i + 1)["h"], F.lit(False))))
        return let(F.sort_array(F.transform(twins, lambda e: e["at"])), covered)

    def runs_of(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, 1, F.size(hashes) - (WINDOW - 1)), lambda h, i: F.xxhash64(
            h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))

    def count(hashes: Column) -> Column:
        return F.when(F.size(hashes) < WINDOW, F.lit(0).cast("long")).otherwise(
            let(runs_of(hashes), lambda runs: F.when(
                F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long"))
                .otherwise(in_order(runs))))

    return let(F.transform(words, lambda w: F.xxhash64(w)), count)


def text_profile(text: Column) -> Column:
    """Counts of one text as a struct: words, characters, symbols, lines, repeats."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long")
            .alias("n_symbols"),
            let(lines, lambda x: F.struct(
                F.size(x).cast("long").alias("n"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"))).alias("lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    return let(words_of(text), counts)


def _measures(profile: Column) -> dict[str, Column]:
    n_words = F.greatest(profile["n_words"], F.lit(1))
    return {
        "word_length": profile["word_chars"] / n_words,
        "symbols_per_word": profile["n_symbols"] / n_words,
        "stop_word_share": profile["n_stop_words"] / n_words,
        "repeated_line_share": profile["lines"]["repeated"] / F.greatest(profile["lines"]["n"], F.lit(1)),
    }


def fails_base(profile: Column) -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (profile["n_words"] < MIN_WORDS) | (
        100 * profile["n_repeat_words"] > MAX_REPEATED_PERCENT * profile["n_words"])


def passes(profile: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression that holds where the text meets the base rule and all ``rules``."""
    measures, verdict = _measures(profile), ~fails_base(profile)
    for rule in rules:
        within = F.lit(True)
        if rule.least is not None:
            within = within & (measures[rule.measure] >= rule.least)
        if rule.most is not None:
            within = within & (measures[rule.measure] <= rule.most)
        verdict = verdict & (within | (profile["n_words"] < rule.from_words))
    return verdict


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Per document its counts, measures and verdict."""
    profiled = docs.select(F.col(id_column), text_profile(F.col(text_column)).alias("profile"))
    profile = F.col("profile")
    return profiled.select(
        id_column, "profile.n_words", "profile.word_chars", "profile.n_symbols",
        profile["lines"]["repeated"].alias("n_dup_lines"), "profile.n_repeat_words",
        fails_base(profile).alias("base_failed"), passes(profile, rules).alias("kept"),
        *[value.alias(name) for name, value in _measures(profile).items()])


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_column: str = "text") -> DataFrame:
    """The documents that meet all rules, with their columns unchanged."""
    return docs.filter(let(text_profile(F.col(text_column)), lambda p: passes(p, rules)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return quality_report(documents(spark, tables_dir))
