"""Quality rules for web text: a table of thresholds compiled into one projection."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"
NOT_SYMBOLS = "[^#*$%&|<>]+"
WINDOW = 5

# Very common words of languages in Latin script; running text in these languages
# cannot do without them.  By line: English, German, French, Spanish, Italian,
# Portuguese, Dutch, Swedish, Danish and Norwegian, Polish, Czech, Romanian, Hungarian,
# Finnish, Turkish, Indonesian.
STOP_WORDS = (
    "the", "and", "of", "to", "in", "that", "is", "it", "for", "with", "as", "was", "on", "be", "at", "by",
    "der", "die", "das", "und", "zu", "den", "von", "mit", "ist", "ein", "nicht", "auf", "sich", "dem",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "est", "que", "en", "pour", "dans", "par",
    "el", "los", "las", "y", "del", "se", "con", "una", "no", "su", "es", "al", "lo", "por",
    "il", "di", "che", "per", "non", "sono", "della",
    "o", "os", "da", "do", "em", "um", "uma", "não", "para", "com",
    "het", "een", "van", "niet", "dat", "te", "zijn", "voor",
    "och", "att", "som", "det", "är", "på", "av", "för",
    "og", "er", "til", "ikke", "af", "har",
    "i", "w", "nie", "na", "z", "jest", "że",
    "a", "v", "je", "že", "s",
    "și", "nu", "cu", "pe", "din",
    "az", "és", "hogy", "nem", "egy",
    "ja", "ei", "että", "oli", "mutta",
    "ve", "bir", "bu", "için", "ile",
    "yang", "dan", "untuk", "dengan",
)
# Shorter texts may well hold none of them.
STOP_WORDS_FROM = 50


@dataclass(frozen=True)
class Rule:
    """A document passes when ``measure`` lies from ``low`` to ``high``; a missing bound always holds."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


# The measures are SQL expressions over the counts of text_counts.
RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", low=2.0, high=14.0),
    Rule("symbols_per_word", "try_divide(n_symbols, n_words)", high=0.1),
    # Texts that are short or mostly in another script have no value here, and pass.
    Rule("stop_word_share", f"CASE WHEN n_words >= {STOP_WORDS_FROM} AND 2 * n_latin >= word_chars THEN n_stop_words / n_words END",
         low=0.02),
    Rule("repeated_line_share", "try_divide(n_dup_lines, n_lines)", high=0.5),
)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def text_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that rules are written over; ``text`` may be null or empty.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with a
    word), n_dup_lines (of those, lines equal to an earlier one), n_repeat_words
    (words in windows of five words that occur at least twice in the text),
    n_stop_words (in small letters or with a capital first) and n_latin (letters A-Z and a-z).
    Columns of ``df`` with these names are replaced.
    """
    given = [c for c in df.columns if c not in COUNTS]
    whole = F.coalesce(F.col(text), F.lit(""))
    core = F.btrim(whole, F.lit(BLANKS))
    words = F.when(core != "", F.split(core, WHITE_SPACE)).otherwise(F.array().cast("array<string>"))
    stop_words = [form for w in STOP_WORDS for form in (w, w.capitalize())]
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    one = df.select(
        *given, words.alias("_words"), lines.alias("_lines"),
        F.length(F.regexp_replace(whole, NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(whole, "[^A-Za-z]+", "")).cast("long").alias("n_latin"))
    two = one.select(
        *given, "n_symbols", "n_latin", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("_words", lambda w: w.isin(*stop_words))).cast("long").alias("n_stop_words"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    # The hash of a window is that of its halves' and its last word's hashes, all bits
    # of each, so every word is read in three plain array passes.
    after = lambda values, k: F.slice(values, k + 1, F.greatest(F.size(values) - k, F.lit(0)))
    join = lambda a, b: F.xxhash64(a, b)
    pairs = two.withColumn("_pairs", F.zip_with("_hashes", after("_hashes", 1), join))
    fours = pairs.withColumn("_fours", F.zip_with("_pairs", after("_pairs", 2), join))
    three = fours.withColumn("_windows", F.when(F.size("_hashes") >= WINDOW, F.slice(
        F.zip_with("_fours", after("_hashes", 4), join), 1, F.greatest(F.size("_hashes") - 4, F.lit(0)))))
    # Most texts repeat no window; only the others sort theirs with positions.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    four = three.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    same = lambda x, i: (x["h"] == F.get("_sorted", i - 1)["h"]) | (x["h"] == F.get("_sorted", i + 1)["h"])
    five = four.withColumn("_found", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"])))
    gap = F.transform("_found", lambda at, i: F.least(
        F.lit(WINDOW), F.coalesce(at - F.get("_found", i - 1), F.lit(WINDOW))).cast("long"))
    return five.select(*given, *[c for c in COUNTS if c != "n_repeat_words"],
                       F.coalesce(_array_sum(gap), F.lit(0)).cast("long").alias("n_repeat_words"))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_latin", "n_repeat_words")


def base_failed() -> Column:
    """Too short, or more than a fifth of the words lie in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """All rules as one condition; a measure without a value (no words) passes."""
    checks = [F.coalesce(test, F.lit(True)) for rule in rules for test in (
        F.expr(rule.measure) >= rule.low if rule.low is not None else None,
        F.expr(rule.measure) <= rule.high if rule.high is not None else None) if test is not None]
    return reduce(Column.__and__, checks, F.lit(True))


def judge(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``df`` with its text counts, ``base_failed`` and ``kept``.

    Null and blank texts have no words, so they fail.  All rows come back.
    """
    counted = text_counts(df, text)
    return counted.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & passes(rules))


def kept_rows(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``df`` that pass the rules, as they were."""
    rows = df.select(F.struct("*").alias("_given"), F.col(text).alias("_text"))
    judged = judge(rows, "_text", rules).withColumn("_number", F.monotonically_increasing_id())
    # A row number keeps the optimizer from working the counts out anew inside the filter.
    return judged.where(F.col("kept") & (F.col("_number") >= 0)).select("_given.*")
