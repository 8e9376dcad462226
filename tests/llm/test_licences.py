"""Licence phrases and notices, on texts made for the test."""

from __future__ import annotations

import re

from ngramstats.llm import licences


def _plain_places(text):
    """All places of the plain phrases, by comparing every run of words."""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), sorted((label, i) for phrase, label in licences.PHRASES.items() for i in range(len(words))
                              if words[i:i + len(phrase.split())] == phrase.split())


def test_phrases_equal_a_plain_search(spark, sf0001):
    texts = ["CC BY-NC 4.0, cc-by and CC\x00BY", "the General Public Licence", "GENERAL public\nlicense general public license", "all all rights reserved rights reserved",
             "", None, "general public", "İcc by", "ccc by cc", "All rights reserved. " * 3000, "é cc by", "reserved rights all", "-" * 50]
    docs = spark.createDataFrame([(-1 - i, t, 0, "x") for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, words int, hits string")
    docs = docs.unionByName(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text"), allowMissingColumns=True)
    found = {r.doc_id: (r.n_words, sorted((p.label, p.start) for p in r.places if p.phrase)) for r in licences.find_licences(docs).collect()}
    assert found == {r.doc_id: _plain_places(r.text) for r in docs.collect()}
    assert licences.find_licences(docs.limit(0)).count() == 0


def test_notices_may_differ_in_words_but_not_in_the_key_phrase(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = [f"x y {notice} and more", notice.replace("obtaining", "getting"), notice.replace("free of charge", "free of cost"),
             "Released under the MIT License.", "permission to copy the software is granted to any person", notice[len("Permission "):]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(p.label, p.start) for p in r.places] for r in licences.find_licences(docs).collect()}
    assert found == {0: [("mit", 2)], 1: [("mit", 0)], 2: [], 3: [("mit", 0)], 4: [], 5: [("mit", -1)]}
