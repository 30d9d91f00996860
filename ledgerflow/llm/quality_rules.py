"""Quality rules for texts: one threshold table, compiled into Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import SEPARATORS

#: measure, least, most; a document is kept when every measure lies within its bounds.
THRESHOLDS = [
    ("n_words", 20, None),
    ("repeat_word_share", None, 0.3),
    ("mean_word_length", 2, 15),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.5),
]

#: The commonest function words by language; texts in other languages are not judged by them.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from or an not".split(),
    "fr": "de la le et les en des du un une que est pour par dans avec qui pas sur au".split(),
    "de": "der die und den von zu das sich mit auf für ist im nicht dem ein eine als".split(),
    "es": "el y los las se del por con no una su para es al lo".split(),
}

WINDOW = 8


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SEPARATORS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \x09-\x0D]+"))


def _repeated(positions: Column) -> Column:
    """Words covered by the windows at these ascending positions."""
    steps = F.aggregate(
        F.sequence(F.lit(1), F.size(positions) - 1),
        F.lit(WINDOW).cast("bigint"),
        lambda total, i: total + F.least(F.lit(WINDOW), F.get(positions, i) - F.get(positions, i - 1)),
    )
    return F.when(F.size(positions) > 1, steps).otherwise(F.lit(0).cast("bigint"))


def quality_measures(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every measure of the threshold table, and the counts behind them, for each row of ``docs``.

    ``docs`` needs ``key`` and ``text``; other columns are ignored and a null
    text has no words.  Counts are exact: ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    one) and ``n_repeat_words`` (words in runs of eight that occur again in the
    same text).  Shares of nothing are 0.  ``stop_word_share`` is null, which
    passes every rule, where a column ``lang`` names a language without a list of
    stop words.
    """
    lang = F.lower(F.substring(F.col("lang").cast("string"), 1, 2)) if "lang" in docs.columns else F.lit(None).cast("string")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    has_word = lambda line: F.btrim(line, F.lit(SEPARATORS)) != ""
    rows = docs.select(
        F.col(key),
        _words(text).alias("words"),
        F.filter(F.split(text, "\n"), has_word).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (lang.isNull() | lang.isin(*STOP_WORDS)).alias("listed"),
    )
    rows = rows.select(
        "*",
        F.size("words").cast("bigint").alias("n_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("ids"),
    )
    window = lambda i: F.xxhash64(F.slice("ids", i, WINDOW))
    rows = rows.withColumn(
        "windows",
        F.when(F.col("n_words") > WINDOW, F.transform(F.sequence(F.lit(1), (F.col("n_words") - WINDOW + 1).cast("int")), window)),
    )
    # Only texts that have a repeated window sort them, to find where the repeated ones stand.
    again = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("sorted", F.when(again, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    same = lambda i, j: F.get("sorted", i)["h"] == F.get("sorted", j)["h"]
    twice = F.filter(F.sequence(F.lit(0), F.size("sorted") - 1), lambda i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)))
    rows = rows.withColumn("places", F.when(F.col("sorted").isNotNull(), F.sort_array(F.transform(twice, lambda i: F.get("sorted", i)["at"]))))
    lines = F.size("lines")
    stops = F.size(F.filter("words", lambda w: F.lower(w).isin(sorted(set().union(*STOP_WORDS.values())))))
    counts = rows.select(
        key,
        "n_words",
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        (lines - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(_repeated(F.col("places")), F.lit(0)).cast("bigint").alias("n_repeat_words"),
        stops.alias("stops"),
        lines.alias("n_lines"),
        "listed",
    )
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return counts.select(
        *counts.columns[:6],
        share("n_repeat_words", "n_words").alias("repeat_word_share"),
        share("word_chars", "n_words").alias("mean_word_length"),
        share("n_symbols", "n_words").alias("symbols_per_word"),
        F.when(F.col("listed"), share("stops", "n_words")).alias("stop_word_share"),
        share("n_dup_lines", "n_lines").alias("duplicate_line_share"),
    )


def passes(thresholds: list[tuple] = THRESHOLDS) -> Column:
    """The table as one condition over the measures; a measure that is null passes."""
    verdict = F.lit(True)
    for measure, least, most in thresholds:
        if least is not None:
            verdict &= F.coalesce(F.col(measure) >= least, F.lit(True))
        if most is not None:
            verdict &= F.coalesce(F.col(measure) <= most, F.lit(True))
    return verdict


def keep_good(docs: DataFrame, thresholds: list[tuple] = THRESHOLDS) -> DataFrame:
    """The rows of ``docs`` that pass the table, with all their columns, whatever their names.

    The verdict contains a row number, so that Spark evaluates it once where it
    stands; a filter on it would else be copied, with all that it is made of,
    into every step below.
    """
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *(c for c in ("text", "lang") if c in docs.columns))
    verdict = passes(thresholds) & (F.monotonically_increasing_id() >= 0)
    good = quality_measures(row, "row").select("row", verdict.alias("good")).where("good")
    return good.select(*(F.col(f"row.`{c}`").alias(c) for c in docs.columns))
