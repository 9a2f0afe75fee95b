"""Find licence notices in texts by their rarest words and relative positions.

Column expressions only; every text is read whole.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Openings of well-known licence notices, lower-cased, without punctuation.
TEMPLATES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files the software to deal in the software without restriction",
    "apache-2": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted "
           "provided that the following conditions are met",
    "gpl": "licensed under the gnu general public license",
    "mpl-2": "subject to the terms of the mozilla public license v 2 0",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee "
           "is hereby granted",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
}

# What a text must say word for word to carry the label.
KEY_PHRASES = {
    "mit": "permission is hereby granted free of charge",
    "apache-2": "apache license version 2",
    "bsd": "redistribution and use in source and binary forms",
    "gpl": "gnu general public license",
    "mpl-2": "mozilla public license",
    "isc": "permission to use copy modify and or distribute this software",
    "unlicense": "free and unencumbered software",
    "cc-by-nc": "cc by nc",
    "cc-by-sa": "cc by sa",
}

# Phrases that name a licence by themselves.
NAMING_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

RARE_WORDS = 4
_WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(_WORD), F.lit(0))


def word_rarity(docs: DataFrame, text_col: str = "text") -> dict[str, float]:
    """Inverse document frequency over all of ``docs`` of each word of the
    licence notices (a fixed list, so the result is small)."""
    vocabulary = sorted({w for x in (*TEMPLATES.values(), *NAMING_PHRASES) for w in x.split()})
    known = F.array_intersect(_words(text_col), F.array(*map(F.lit, vocabulary)))
    counts = dict(docs.select(F.explode(F.array_append(known, F.lit(""))).alias("w")).groupBy("w").count().collect())
    return {w: log((counts.get("", 0) + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}


def scan_licences(docs: DataFrame, rarity: dict[str, float], text_col: str = "text") -> DataFrame:
    """``docs`` in a struct ``row``, with the licences its texts name or quote.

    The index holds the RARE_WORDS rarest words of each notice with their
    positions in it.  Each of them that a text has votes for the place where
    the notice would begin; where two agree, the notice's key phrase must
    stand, word for word, at its place.  Naming phrases count wherever their
    words stand together.

    Adds ``n_words``; ``n_base``, ``first_word`` and ``last_word`` for the
    naming phrases (number of places, first and last start, null without any);
    ``base_labels`` and ``labels``, sorted and joined with commas; and
    ``score``, 1 for a naming phrase, else the largest share of a notice's
    indexed words found in place.  A null text is empty.
    """
    names = sorted(TEMPLATES)
    index: dict[str, list[int]] = {}
    for k, name in enumerate(names):
        words = TEMPLATES[name].split()
        for w in sorted(set(words), key=lambda w: (-rarity[w], w))[:RARE_WORDS]:
            # One number says which notice, and where in it: k * 2^32 - place.
            index.setdefault(w, []).extend((k << 32) - i for i, x in enumerate(words) if x == w)
    anchors = {x: max(x.split(), key=lambda w: (rarity[w], w)) for x in NAMING_PHRASES}
    wanted = sorted({*index, *anchors.values()})

    rows = docs.select(F.struct("*").alias("row"), _words(text_col).alias("words"))
    placed = F.transform("words", lambda w, i: F.when(w.isin(wanted), F.struct(w.alias("w"), i.cast("long").alias("i"))))
    rows = rows.select("row", "words", F.size("words").cast("long").alias("n_words"),
                       F.when(F.arrays_overlap("words", F.array(*map(F.lit, wanted))), F.filter(placed, lambda x: x.isNotNull()))
                       .otherwise(F.array().cast("array<struct<w:string,i:bigint>>")).alias("hits"))

    def says(start: Column, phrase: Column, size: Column) -> Column:
        """The words from ``start`` (from 0) on are the phrase."""
        return (start >= 0) & (F.array_join(F.slice("words", F.greatest(start, F.lit(0)).cast("int") + 1, size), " ")
                               == phrase)

    def places(phrase: str) -> Column:
        before = phrase.split().index(anchors[phrase])
        own = F.filter("hits", lambda h: (h["w"] == anchors[phrase]) & says(
            h["i"] - before, F.lit(phrase), F.lit(len(phrase.split()))))
        return F.transform(own, lambda h: F.struct((h["i"] - before).alias("i"), F.lit(NAMING_PHRASES[phrase]).alias("label")))

    postings = F.create_map(*[x for w, at in index.items()
                              for x in (F.lit(w), F.array(*[F.lit(v).cast("long") for v in at]))])
    votes = F.sort_array(F.flatten(F.transform("hits", lambda h: F.transform(
        F.coalesce(postings[h["w"]], F.array().cast("array<bigint>")), lambda v: v + h["i"] + (1 << 16)))))
    rows = rows.select("row", "words", "n_words", F.concat(*map(places, NAMING_PHRASES)).alias("named"), votes.alias("votes"))
    agreed = F.filter("votes", lambda v, i: (F.get("votes", i + 1) == v) & ((i == 0) | (F.get("votes", i - 1) != v)))
    notices = F.array(*[F.struct(
        F.lit(name).alias("label"), F.lit(KEY_PHRASES[name]).alias("key"), F.lit(len(KEY_PHRASES[name].split())).alias("size"),
        F.lit(f" {TEMPLATES[name]} ".split(f" {KEY_PHRASES[name]} ")[0].count(" ")).alias("at"),
        F.lit(float(sum(k << 32 == (v + 1000) >> 32 << 32 for at in index.values() for v in at))).alias("indexed"))
        for k, name in enumerate(names)])

    def notice(v: Column) -> Column:
        return F.get(notices, F.shiftright(v, 32).cast("int"))

    def begin(v: Column) -> Column:
        return v.bitwiseAND(F.lit((1 << 32) - 1)) - (1 << 16)

    quoted = F.filter(agreed, lambda v: says(begin(v) + notice(v)["at"], notice(v)["key"], notice(v)["size"]))
    rows = rows.select("row", "n_words", "named", "votes", quoted.alias("quoted"))
    share = F.array_max(F.transform("quoted", lambda q: F.size(F.filter("votes", lambda v: v == q)) / notice(q)["indexed"]))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return rows.select(
        "row", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min("named.i").alias("first_word"), F.array_max("named.i").alias("last_word"),
        joined(F.col("named.label")).alias("base_labels"),
        joined(F.concat("named.label", F.transform("quoted", lambda q: notice(q)["label"]))).alias("labels"),
        F.when(F.size("named") > 0, 1.0).otherwise(F.least(F.coalesce(share, F.lit(0.0)), F.lit(1.0))).alias("score"))
