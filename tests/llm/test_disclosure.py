"""Personal data against a plain version, and words that give it away. All persons, addresses and numbers are made up."""

from __future__ import annotations

import re
import time

from ngramstats.llm import disclosure

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _is_valid(kind, match):
    digits = [int(d) for d in re.sub("[^0-9]", "", match)]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _plain_spans(text):
    return [(kind, *m.span()) for kind, form in FORMS.items() for m in re.finditer(form, text or "") if _is_valid(kind, m.group())]


def test_spans_equal_a_plain_version(spark, sf0001, data_root):
    made_up = ["4111 1111 1111 1111 +1 (487) 555-7209", "256.1.1.1 a@b.co", None, "", "é🎉 +49 30 1234567, 010.002.3.4"]
    docs = spark.createDataFrame(list(enumerate(made_up, -9)), "doc_id long, text string")
    for folder in (sf0001, f"{data_root}/odd"):
        docs = docs.union(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    rows = disclosure.personal_data(docs).select("doc_id", "text_hash", "entities").collect()
    found = sorted((r.doc_id, [(e.kind, e.start, e.end) for e in r.entities]) for r in rows)
    assert found == sorted((r.doc_id, _plain_spans(r.text)) for r in docs.collect())


def test_texts_full_of_numbers_take_no_longer_than_others(spark):
    texts = [" x ".join(str(10 + i % 90) for i in range(100_000)), " x ".join("10.0.0.1" for _ in range(100_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    began = time.monotonic()
    assert {r.doc_id: len(r.entities) for r in disclosure.personal_data(docs).collect()} == {0: 0, 1: 100_000}
    assert time.monotonic() - began < 60


def test_a_name_beside_an_address_in_one_or_two_texts_is_replaced(spark):
    texts = ["Quillfeather wrote to q@mail.example about the item", "thanks to all who wrote about the item"]
    twice = [f"{t} from Brambleworth at b@mail.example" for t in ("the item is", "all thanks")]
    texts += twice + ["the item is from all at mail who wrote about thanks to"] * 200 + ["from Ferrimond at the item"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    clean = {r.doc_id: (r.text, r.spans) for r in disclosure.sanitise(docs).collect()}
    assert clean[0] == ("[detail] wrote to [email] about the item", "own")
    assert clean[2] == ("the item is from [detail] at [email]", "own") and clean[3] == ("all thanks from [detail] at [email]", "own")
    assert all(clean[i] == (texts[i], "own") for i in (1, *range(4, len(texts))))
    assert disclosure.sanitise(docs.limit(0)).count() == 0
