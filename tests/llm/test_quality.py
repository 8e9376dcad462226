"""Quality rules against a plain version in Python, and on odd tables."""

from __future__ import annotations

import re
from collections import Counter

from ngramstats.llm import quality_outliers, small_joins

SCHEMA = "doc_id long, text string, lang string, source string"


def _plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_counts_equal_a_plain_version(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = {r.doc_id: r for r in quality_outliers.judge_quality(docs).collect()}
    expected = {r.doc_id: _plain_counts(r.text) for r in docs.collect()}
    assert {i: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for i, r in found.items()} == expected


def test_texts_of_repeated_lines_are_rejected(spark):
    usual = [" ".join(f"word{(i * 7 + j * j) % 97}" for j in range(40 + i % 30)) for i in range(300)]
    every_second = "\n".join(f"read more here\n{' '.join(f'word{(j * 13 + k * k) % 97}' for k in range(7))}" for j in range(20))
    one_repeated = usual[0] + "\nread more here\n" + usual[3] + "\nread more here"
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate([*usual, every_second, one_repeated])], SCHEMA)
    assert [r.doc_id for r in quality_outliers.judge_quality(docs).filter("not kept").collect()] == [300]


def test_many_sources_give_the_same_verdicts(spark, monkeypatch):
    rows = [(i, " ".join(f"{'#' * (i % 40 == 0)}word{(i * 7 + j * j) % 97}" for j in range(40 + i % 30)), "en", f"s{i % 3}") for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    few = {r.doc_id: (r.kept, round(r.distance, 6)) for r in quality_outliers.judge_quality(docs).collect()}
    monkeypatch.setattr(small_joins, "SENT_ROWS", 0)
    assert {r.doc_id: (r.kept, round(r.distance, 6)) for r in quality_outliers.judge_quality(docs).collect()} == few


def test_kept_documents_have_all_their_columns(spark):
    text = " ".join(f"word{j}" for j in range(40))
    docs = spark.createDataFrame([(1, text, None, None, "a", 5), (1, text, None, None, "a", 5), (2, None, "en", "s", "b", 6)],
                                 f"{SCHEMA}, rejected string, _row int")
    assert [tuple(r) for r in quality_outliers.keep_usual(docs).collect()] == [(1, text, None, None, "a", 5)] * 2
    assert quality_outliers.keep_usual(docs.limit(0)).count() == 0
