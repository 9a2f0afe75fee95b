"""Reject texts that are not prose: too short, repetitive, or made of other
characters and words than the languages of the corpus.

Column expressions only; every text is read whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most common words of each language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in is that for it with as was on be by are this at from or",
    "es": "de la que el en y a los del se las por un para con no una su al lo",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur il",
}
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "#*$%&|<>"
# A text is judged by its characters or words only if it has this many.
MIN_JUDGED_CHARS = 300
MIN_JUDGED_WORDS = 60
# Largest Jensen-Shannon distance (0 to 1) to the nearest language.
MAX_CHAR_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.3

CLASSES = ("lower", "wide", "space", "upper", "digit", "symbol", "other")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_statistics(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (by default all) in a struct ``row``,
    and what the rules count in the text: words and their characters, symbols,
    repeated lines, words in repeated windows, characters by class, and the
    occurrences of each common word.  A null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*(keep or ["*"])).alias("row"), F.col(lang_col).alias("lang"), text.alias("text"),
                       F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)).alias("words"),
                       # Few characters are left, so counting them by class is cheap.
                       F.regexp_replace(text, r"[a-z\x{80}-\x{10FFFF}\x20\x09-\x0D]+", "").alias("rest"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    windows = bound(F.transform("words", lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *[F.get(h, i + j) for j in range(1, WINDOW)])))

    def repeated(hashes: Column) -> Column:
        """Words covered by the windows whose hash occurs twice or more."""
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bound(placed, lambda s: F.array_sort(F.transform(F.filter(
            s, lambda x, k: F.get(s, k + 1)["h"].eqNullSafe(x["h"])
            | ((k > 0) & F.get(s, k - 1)["h"].eqNullSafe(x["h"]))), lambda x: x["i"])))
        return bound(starts, lambda s: F.aggregate(s, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
                                                   lambda a, i: F.struct(i.alias("last"), (
                                                       a["n"] + F.least(i - a["last"], F.lit(WINDOW))).alias("n")))["n"])

    def gone(column: str, pattern: str) -> Column:
        return (F.length(column) - F.length(F.regexp_replace(column, pattern, ""))).cast("long")

    common = sorted({w for x in COMMON_WORDS.values() for w in x.split()})
    counted = bound(F.filter("words", lambda w: w.isin(common)), lambda c: F.transform(
        F.array_distinct(c), lambda w: F.struct(w.alias("word"), F.size(F.filter(c, lambda x: x == w)).alias("n"))))
    rows = rows.select(
        "row", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), F.length("text").cast("long").alias("chars"),
        F.when(F.octet_length("text") == F.length("text"), 0)
        .otherwise(F.length(F.regexp_replace("text", r"[\x00-\x7F]+", ""))).cast("long").alias("wide"), F.length("rest").alias("marks"),
        gone("rest", r"[#*$%&|<>]+").alias("n_symbols"), gone("rest", "[A-Z]+").alias("upper"),
        gone("rest", "[0-9]+").alias("digit"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(repeated(h)))
        .cast("long").alias("n_repeat_words"), counted.alias("common"))
    plain = F.greatest(F.col("word_chars") - F.col("wide") - F.col("marks"), F.lit(0))
    sizes = {"lower": plain, "wide": F.col("wide"), "space": F.col("chars") - F.col("word_chars"), "upper": F.col("upper"),
             "digit": F.col("digit"), "symbol": F.col("n_symbols"),
             "other": F.col("marks") - F.col("upper") - F.col("digit") - F.col("n_symbols")}
    return (rows.withColumn("classes", F.array(*[sizes[c].cast("double") for c in CLASSES]))
            .drop("wide", "marks", "upper", "digit", "chars"))


def language_profiles(stats: DataFrame) -> dict[str, tuple[list[float], dict[str, float]]]:
    """For each language that ``stats`` labels, the shares of the character
    classes in all its texts, and those of its COMMON_WORDS, if it has a list."""
    known = stats.where("lang is not null")
    sums = known.groupBy("lang").agg(F.sum("n_words"), *[F.sum(F.get("classes", F.lit(i))) for i in range(len(CLASSES))])
    words = known.select("lang", F.explode("common").alias("c")).groupBy("lang", "c.word").agg(F.sum("c.n")).collect()
    out = {}
    for lang, n, *classes in sums.collect():
        if n:
            own = set(COMMON_WORDS.get(lang, "").split())
            out[lang] = ([x / sum(classes) for x in classes], {w: c / n for k, w, c in words if k == lang and w in own})
    return out


def _half(p: Column, q: Column) -> Column:
    """One outcome's part of the Jensen-Shannon divergence, in bits."""
    def part(x: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return (part(p) + part(q)) / 2


def _distance(parts: Column) -> Column:
    return F.sqrt(F.greatest(parts, F.lit(0.0)))


def judge_quality(stats: DataFrame, profiles: dict[str, tuple[list[float], dict[str, float]]]) -> DataFrame:
    """Add ``base_failed``, ``char_distance``, ``word_distance`` and ``kept``.

    ``base_failed``: fewer than MIN_WORDS words, or more than
    MAX_REPEATED_PERCENT of them in repeated windows.  The distances are
    Jensen-Shannon distances to the nearest language profile; null for texts
    too short to judge, and if there are no profiles.  Words aren't judged if the
    text's language, or without a label the one nearest by characters, has no
    common words listed.  ``kept`` texts pass all.
    """
    # Out of a one-element generator, so that a filter on the verdict reads each
    # count instead of repeating how it is worked out from the text.
    counts = [c for c in stats.columns if c not in ("row", "lang")]
    stats = stats.select("*", F.explode(F.array(F.struct(*counts))).alias("_counts")).select(
        *[F.col(f"_counts.{c}") if c in counts else c for c in stats.columns])
    total = F.aggregate("classes", F.lit(0.0), lambda a, x: a + x)
    chars, words = [], []
    unlisted = [lang for lang, (_, common) in profiles.items() if not common]
    for classes, common in profiles.values():
        chars.append(_distance(sum((_half(F.get("classes", F.lit(i)) / total, F.lit(q))
                                    for i, q in enumerate(classes)), F.lit(0.0))))
        shares = F.create_map(*[F.lit(x) for pair in common.items() for x in pair]) if common else None
        if shares is None:
            continue
        own = F.filter("common", lambda c: F.coalesce(shares[c["word"]], F.lit(0.0)) > 0)
        seen = F.aggregate(own, F.struct(F.lit(0.0).alias("p"), F.lit(0.0).alias("q"), F.lit(0.0).alias("d")),
                           lambda a, c: F.struct(
                               (a["p"] + c["n"] / F.col("n_words")).alias("p"), (a["q"] + shares[c["word"]]).alias("q"),
                               (a["d"] + _half(c["n"] / F.col("n_words"), shares[c["word"]])).alias("d")))
        listed = F.lit(sum(common.values()))
        # Common words that the text lacks, and all other words as one outcome.
        words.append(_distance(bound(
            F.struct(seen.alias("s"), listed.alias("all")),
            lambda x: x["s"]["d"] + (x["all"] - x["s"]["q"]) / 2 + _half(1 - x["s"]["p"], 1 - x["all"]))))

    def nearest(found: list[Column], enough: Column) -> Column:
        return F.when(enough, F.array_min(F.array(*found))) if found else F.lit(None).cast("double")

    judged = F.col("n_words") >= MIN_JUDGED_WORDS
    if unlisted:
        by_chars = F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(lang).alias("lang"))
                                         for d, lang in zip(chars, profiles)]))["lang"]
        judged &= ~F.coalesce("lang", by_chars).isin(unlisted)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (stats.withColumns({"base_failed": failed, "char_distance": nearest(chars, total >= MIN_JUDGED_CHARS),
                               "word_distance": nearest(words, judged)})
            .withColumn("kept", ~F.col("base_failed")
                        & (F.coalesce("char_distance", F.lit(0.0)) <= MAX_CHAR_DISTANCE)
                        & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)))


def good_documents(docs: DataFrame, **columns: str) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules.

    Texts are read twice, for the profiles and for the verdict, so that no copy of them is kept.
    """
    stats = text_statistics(docs, **columns)
    return judge_quality(stats, language_profiles(stats)).where("kept").select("row.*")
