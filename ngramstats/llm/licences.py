"""Find licence notices and phrases in texts by their rarest words.

Every phrase and notice is a template: a run of words. How rare its words are
is measured on the texts themselves, and only the rarest are indexed, with
their position in the template. Where a text has an indexed word, its position
less that in the template tells where the whole would start. Places on which
enough indexed words agree are then compared word by word. A notice may differ
in some words, but not in its key phrase.
"""

from __future__ import annotations

import re
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that must stand as they are, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Labels, opening words of the licences' usual notices, and the key phrase that must be in place.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("apache-2.0", "you may not use this file except in compliance with the license", "in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu", "redistribute it and or modify it"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
)
#: Share of a notice's words, weighted by rarity, that must be in place.
LEAST_SHARE = 0.7
#: Words of a template that are indexed: half of them, and at most so many.
INDEXED_WORDS = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words() -> Column:
    """Runs of ASCII letters, digits and other characters beyond ASCII, with A-Z in lower case."""
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(text, _BETWEEN_WORDS), "")


def _split(text: str) -> list[str]:
    return [w for w in re.split(_BETWEEN_WORDS, text.lower()) if w]


def word_rarity(documents: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency, over all texts, of each word of a small vocabulary."""
    own = F.array_intersect(_words(), F.lit(vocabulary))
    rows = documents.select(F.explode(F.array_append(own, F.lit(""))).alias("word")).groupBy("word").count().collect()  # a row a word
    found = {r["word"]: r["count"] for r in rows}
    return {w: log((1 + found.get("", 0)) / (1 + found.get(w, 0))) + 0.01 for w in vocabulary}


def _templates(phrases: dict[str, str], notices: tuple) -> list[tuple[str, list[str], list[str], bool]]:
    """Label, words, key phrase and whether all must match, for each template."""
    found = [(label, _split(phrase), _split(phrase), True) for phrase, label in phrases.items()]
    return found + [(label, _split(text), _split(key), False) for label, text, key in notices]


def find_licences(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """Each row's ``doc_id``, number of words ``n_words``, and the ``places`` of all phrases and notices.

    A place has its ``label``, the number ``start`` of its first word, from 0,
    the ``share`` of the template that is there, and whether it is one of the
    ``phrases``, which are found without exception wherever their words stand
    consecutively. A notice can begin before its text does, so ``start`` may be
    negative. Null and empty texts have no words and no places, repeated rows
    each get their own result, and other columns are not looked at.
    """
    templates = _templates(phrases, notices)
    rarity = word_rarity(documents, sorted({w for _, words, _, _ in templates for w in words}))
    postings: dict[str, list[Column]] = {}
    described = []
    for number, (label, words, key, whole) in enumerate(templates):
        indexed = sorted(range(len(words)), key=lambda i: (-rarity[words[i]], i))[:min(INDEXED_WORDS, ceil(len(words) / 2))]
        agree = len(indexed) if whole else max(1, int(LEAST_SHARE * len(indexed)))
        for at in indexed:
            postings.setdefault(words[at], []).append(F.struct(
                F.lit(number).alias("template"), F.lit(at).alias("at"), F.lit(agree).alias("agree")))
        first = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        total = sum(rarity[w] for w in words)
        described.append(F.struct(
            F.lit(label).alias("label"), F.lit(whole).alias("phrase"), F.lit(words).alias("words"), F.lit(len(key)).alias("key_words"),
            F.array(*(F.lit(rarity[w] / total) for w in words)).alias("weights"), F.array(*(F.lit(first <= i < first + len(key)) for i in range(len(words)))).alias("key")))
    index = F.create_map(*(x for word, found in postings.items() for x in (F.lit(word), F.array(*found))))
    template = F.array(*described)

    def starts(at: Column) -> Column:
        """Where the templates with the word at this position would start."""
        return F.transform(index[F.get("words", at)], lambda p: F.struct(p["template"].alias("template"), (at - p["at"]).alias("start"), p["agree"].alias("agree")))

    def compared(place: Column) -> Column:
        of = F.get(template, place["template"])
        same = F.transform(of["words"], lambda w, i: F.coalesce(F.get("words", place["start"] + i) == w, F.lit(False)))
        share = F.aggregate(F.zip_with(same, of["weights"], lambda s, w: F.when(s, w).otherwise(0.0)), F.lit(0.0), lambda a, b: a + b)
        in_key = F.size(F.filter(F.zip_with(same, of["key"], lambda s, k: s & k), lambda x: x))
        return F.struct(of["label"].alias("label"), place["start"].alias("start"), F.least(share, F.lit(1.0)).alias("share"),
                        of["phrase"].alias("phrase"), (in_key == of["key_words"]).alias("whole_key"))

    return (
        documents.select("doc_id", _words().alias("words"))
        .withColumn("hits", F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(list(postings)), i))))
        .withColumn("starts", F.sort_array(F.flatten(F.transform("hits", starts))))
        # Equal places stand side by side, so enough words agree where the one so many further on is the same.
        .withColumn("likely", F.array_distinct(F.filter("starts", lambda x, i: F.get("starts", i + x["agree"] - 1) == x)))
        .select("doc_id", F.size("words").cast("long").alias("n_words"), F.transform("likely", compared).alias("likely"))
        .select("doc_id", "n_words", F.transform(
            F.filter("likely", lambda x: x["whole_key"] & (x["share"] >= LEAST_SHARE)),
            lambda x: F.struct(x["label"].alias("label"), x["start"].alias("start"), x["share"].alias("share"), x["phrase"].alias("phrase"))).alias("places")))
