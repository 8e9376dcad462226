"""Operators on single documents and pages, on small tables made for each test."""

from __future__ import annotations

import base64
import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from ngramstats.llm import disclosure, mixture, quality_outliers, toxicity, unigram, web_archive

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabularies")


def _documents(spark, texts, start=0):
    return spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts, start)], "doc_id long, text string, lang string, source string")


@needs_tokenizer
def test_tokens_are_the_best_path_and_decode_to_the_text(spark):
    texts = ["It rained.", "  two  blanks ", "a\n\tb", "é漢🎉 x", "", None, "x" * 3000]
    docs = _documents(spark, texts)
    encoded = unigram.encode_texts(docs)
    ids = {r.doc_id: r.token_ids for r in encoded.collect()}
    assert {r.doc_id: r.n_tokens for r in unigram.token_counts(docs).collect()} == {i: len(x) for i, x in ids.items()}
    assert {r.doc_id: r.text for r in unigram.decode_tokens(encoded).collect()} == {i: t or "" for i, t in enumerate(texts)}
    vocabulary = unigram.Vocabulary(unigram.default_model())
    scores = {piece: score for piece, _, score in vocabulary.pieces}
    by_id = {i: score for _, i, score in vocabulary.pieces}
    for i, word in ((0, "▁It▁rained."),):
        best = [0.0] + [float("-inf")] * len(word)
        for end in range(1, len(word) + 1):
            best[end] = max(best[start] + scores.get(word[start:end], float("-inf")) for start in range(end))
        assert sum(by_id[t] for t in ids[i]) == best[-1]


def test_personal_data_by_form(spark):
    # All addresses and numbers are made up for the test.
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    texts = ["a@b.c_d@e.f x", "é🎉x@y.zü 1.2.3.4.5.6.7.8", "a@b.co" * 3, "1.002.3.255 no", None, "", "a" * 20000, "@a.b"]
    found = {r.doc_id: r.spans for r in disclosure.find_disclosures(_documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in found[i]] == [(k, *m.span()) for k, f in forms.items() for m in re.finditer(f, text or "")]
    cards = ["4111 1111 1111 1111", "4111 1111 1111 1112", "+1 (487) 555-7209", "256.1.1.1"]
    found = {r.doc_id: [s.kind for s in r.spans] for r in disclosure.find_disclosures(_documents(spark, cards)).collect()}
    assert found == {0: ["card"], 1: [], 2: ["phone"], 3: []}


def test_words_that_give_an_entity_away_are_removed(spark):
    # An invented person whose name stands near one address only.
    texts = [f"note {c}{c} from Quillfeather at q@mail.example about item {c}" for c in "abcdef"] + ["from the station at noon about an item"] * 200
    clean = {r.doc_id: r.text for r in disclosure.sanitise(_documents(spark, texts)).collect()}
    assert all("Quillfeather" not in clean[i] and "[email]" in clean[i] and " from " in clean[i] for i in range(6))
    assert clean[6] == texts[6]


@needs_tokenizer
def test_ids_that_stand_for_nothing_leave_no_text(spark):
    encoded = unigram.encode_texts(_documents(spark, ["one two", "é ☃ three" * 50, ""])).select("doc_id", "token_ids")
    ids = {r.doc_id: r.token_ids for r in encoded.collect()}
    rows = [(0, ids[0]), (1, None), (2, [-1, 10**9, None]), (3, ids[1]), (4, []), (5, [ids[0][0], 10**9, *ids[0][1:]])]
    found = unigram.decode_tokens(spark.createDataFrame(rows, "doc_id long, token_ids array<int>").coalesce(1)).collect()
    assert [r.text for r in found] == ["one two", "", "", "é ☃ three" * 50, "", "one two"]
    nothing = unigram.decode_tokens(spark.createDataFrame([(0, None), (1, [])], "doc_id long, token_ids array<int>").coalesce(1))
    assert [r.text for r in nothing.collect()] == ["", ""]


def test_words_that_give_an_entity_away_are_removed_everywhere(spark):
    # An invented person whose name stands far from the address, at the end of a sentence, or in a text without it.
    filler = "the train left the station at noon " * 20
    texts = [f"Quillfeather wrote {c}. {filler} q@mail.example {filler} Thanks to Quillfeather." for c in "abcdef"]
    texts += ["the train wrote to Quillfeather, at noon"] + [f"thanks to all who wrote, {filler}"] * 200
    clean = {r.doc_id: r.text for r in disclosure.sanitise(_documents(spark, texts)).collect()}
    assert clean == {i: t.replace("Quillfeather", "[detail]").replace("q@mail.example", "[email]") for i, t in enumerate(texts)}


def test_mix_follows_the_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3] if i % 10 else None) for i in range(3000)] + [(3000, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixture.mix_sources(docs).toPandas()
    assert len(mixed) == len(rows) and mixed.repeats.between(0, 3).all()
    taken = (mixed["size"] * mixed.repeats).groupby(mixed.source.fillna("~")).sum()
    target = mixed.target.groupby(mixed.source.fillna("~")).first()
    assert ((taken - target).abs() <= 4).all()
    assert abs(target.sum() - mixed["size"].sum()) < 1e-6
    assert mixture.take_mix(docs).count() == mixed.repeats.sum()


def test_the_mix_is_found_in_few_passes(spark, monkeypatch):
    passes, store = [], mixture.reliable_checkpoint
    monkeypatch.setattr(mixture, "reliable_checkpoint", lambda df: passes.append(df) or store(df))
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), "abc"[i % 3]) for i in range(300)], "doc_id long, text string, source string")
    assert mixture.mix_sources(docs).count() == 300
    assert len(passes) <= 8


def test_quality_counts_and_outliers(spark):
    usual = [" ".join(f"word{(i * 7 + j * j) % 97}" for j in range(40 + i % 30)) for i in range(400)]
    odd = ["a b c d e " * 4, "short", None, "#$% &|< " * 1 + " ".join(f"*{j}$#<>|" for j in range(60)), "x y\nx y\n\n \n1 2 3 4 5 6 7 8 9"]
    found = {r.doc_id: r for r in quality_outliers.judge_quality(_documents(spark, usual + odd)).collect()}
    assert all(found[i].kept for i in range(400))
    repeated, short, null, symbols, lines = (found[400 + i] for i in range(5))
    assert (repeated.n_words, repeated.n_repeat_words, repeated.base_failed) == (20, 20, True)
    assert short.base_failed and null.n_words == 0 and null.base_failed
    assert not symbols.base_failed and not symbols.kept
    assert lines.n_dup_lines == 1 and lines.word_chars == 13


def test_small_sources_are_judged_by_their_own_kind(spark):
    prose = [(" ".join(f"word{(i * 7 + j * j) % 97}" for j in range(40 + i % 30)), "prose") for i in range(400)]
    code = [(" ".join(f"{'#' if j % 3 == 0 else ''}word{(i * 7 + j * j) % 97}" for j in range(40 + i % 30)), f"code{n}") for n in (10, 150) for i in range(n)]
    odd = [(" ".join(f"*{j}$#<>|" for j in range(60)), "code150")]
    rows = [(i, text, "en", source) for i, (text, source) in enumerate(prose + code + odd)]
    found = quality_outliers.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in found.filter("not kept").collect()] == [len(rows) - 1]


def test_archive_round_trip(spark, tmp_dir):
    pages = [(3, "u3", "<p>é</p>"), (1, "u1", "<p>é</p>"), (2, None, None), (4, "u 4", ""), (5, "u5", "x")]
    folder = f"{tmp_dir}/archive"
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    found = {r.page_id: r for r in web_archive.read_archive(spark, folder).collect()}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert found[page].payload_bytes == len(payload)
        assert found[page].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if found[page].record_type == "response":
            assert bytes(found[page].record).endswith(b"\r\n\r\n" + payload + b"\r\n\r\n")
    assert {p: (r.record_type, r.refers_to) for p, r in found.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2), 5: ("response", None)}


def test_toxic_sentences_are_found_from_document_labels(spark):
    # Invented words stand for insults.
    clean = [f"Sentence {i} is fine. Another one {i % 13} follows here." for i in range(300)]
    toxic = [f"Sentence {i} is fine. You zorgling{i % 3} you." for i in range(100)]
    docs = _documents(spark, clean + toxic + ["", None])
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") >= 300).cast("int").alias("toxic"))
    model = toxicity.train(docs, labels.filter("doc_id % 2 = 0"))
    found = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert all((found[i].score >= 0.5) == (i >= 300) for i in range(402) if i < 400) and found[400].score == found[401].score == 0
    spot = found[301].sentences
    assert [toxic[1][s.start:s.end] for s in spot] == ["You zorgling1 you"] or "zorgling" in toxic[1][spot[0].start:spot[0].end]
