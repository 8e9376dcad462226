"""Find and remove personal data, and the words that would give it away.

E-mail and IP addresses, card and phone numbers are found by their form. Each
one found is a protected entity. How much a word reveals of it is estimated
from the documents that have both: the pointwise mutual information of word and
entity, over the entity's own information content, is the share of what there
is to know about the entity that the word tells. Words that tell nearly all are
removed wherever they stand, also in documents without the entity; those that
tell much, or seem to by a single text, are replaced by a general term. A word
found only in the one text that holds an address is such a case, and often a name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ngramstats.llm.names import unused_name
from ngramstats.session import reliable_checkpoint

#: Kinds of personal data in their order, with the form of a match. The loops
#: give nothing back (++), which changes no match but keeps long texts fast.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What stands for each kind in a cleaned text; the last is for words that are generalised.
PLACEHOLDERS = {"email": "[email]", "ip": "[ip address]", "card": "[card number]", "phone": "[phone number]", "term": "[detail]"}
#: What an estimate from so many different texts is worth: n of n + DOUBT.
DOUBT = 0.5
#: An entity must be in at least this share of the texts with a word, doubt included.
LEAST_LIKELY = 0.5
#: Share of an entity's information from which a word is generalised, and removed.
GENERALISE, REMOVE = 0.9, 0.97
#: Tables of up to so many words are sent to every task, which spares moving the texts; results are the same.
SENT_WORDS = 200_000

TERM = r"(?<![\p{L}\p{M}\p{N}])\p{L}[\p{L}\p{M}]++(?!\p{N})"


def _is_card(match: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = F.reverse(F.translate(match, " -", ""))
    value = F.transform(F.split(digits, ""), lambda d, i: (d.cast("int") * (i % 2 + 1)))
    total = F.aggregate(value, F.lit(0), lambda sum_, v: sum_ + v - F.when(v > 9, 9).otherwise(0))
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


_VALID = {
    "email": lambda match: F.lit(True),
    "ip": lambda match: match.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|\z)){4}$"),
    "card": _is_card,
    "phone": lambda match: F.length(F.regexp_replace(match, "[^0-9]", "")).between(9, 15),
}


def _pieces(text: Column, form: str) -> Column:
    """Each match with the length of the ``gap`` before it and its own."""
    gaps = F.transform(F.split(text, form, -1), F.length)
    pieces = F.zip_with(gaps, F.regexp_extract_all(text, F.lit(form), F.lit(0)), lambda gap, match: F.struct(
        gap.alias("gap"), F.length(match).alias("length"), match.alias("match")))
    return F.filter(pieces, lambda p: p["match"].isNotNull())


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _placed(pieces: Column, wanted: Callable[[Column], Column]) -> Column:
    """The pieces whose match is ``wanted``, with their ``start`` and ``end`` in code points.

    Pieces are placed in runs of about the square root of their number, so
    that no long array grows piece by piece in a text full of matches.
    """
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def in_run(run: Column, first: Column) -> Column:
        return F.aggregate(run, F.struct(first.alias("at"), none.alias("found")), lambda done, p: F.struct(
            (done["at"] + p["gap"] + p["length"]).alias("at"),
            F.when(wanted(p["match"]), F.array_append(done["found"], F.struct(
                (done["at"] + p["gap"]).alias("start"), (done["at"] + p["gap"] + p["length"]).alias("end"), p["match"].alias("match")))
            ).otherwise(done["found"]).alias("found")))["found"]

    def in_runs(all_pieces: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(all_pieces))).cast("int")
        runs = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.slice(all_pieces, i * size + 1, size))
        return _let(runs, lambda r: _let(_starts(r), lambda first: F.flatten(F.transform(r, lambda run, i: in_run(run, F.get(first, i))))))

    def _starts(runs: Column) -> Column:
        lengths = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda n, p: n + p["gap"] + p["length"]))
        return F.aggregate(lengths, F.array(F.lit(0)), lambda done, n: F.array_append(done, F.element_at(done, -1) + n))

    return _let(pieces, lambda p: F.when(F.size(p) > 0, in_runs(p)).otherwise(none))


def _valid(text: Column, kind: str) -> Column:
    """The matches of one kind that are what they look like."""
    return F.transform(_placed(_pieces(text, FORMS[kind]), _VALID[kind]), lambda m: F.struct(
        F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["match"].alias("match")))


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _term(word: Column) -> Column:
    """What stands for a word in any case."""
    return F.xxhash64(F.lower(word))


def _terms(text: Column) -> Column:
    """The different words of a text, without those inside e-mail addresses."""
    rest = F.when(text.contains("@"), F.regexp_replace(text, FORMS["email"], " ")).otherwise(text)
    return F.array_distinct(F.transform(F.regexp_extract_all(rest, F.lit(TERM), F.lit(0)), _term))


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``entities``, the valid matches of every kind, for each row, and the ``terms`` of rows that have any."""
    text = _text()
    hints = {"email": text.contains("@"), "phone": text.contains("+")}
    kinds = [F.when(hints.get(kind, text.rlike("[0-9]")), _valid(text, kind)).otherwise(
        F.array().cast("array<struct<kind:string,start:int,end:int,match:string>>")) for kind in FORMS]
    return documents.select("doc_id", F.xxhash64(text).alias("text_hash"), F.concat(*kinds).alias("entities"), text.alias("text")).select(
        "doc_id", "text_hash", "entities", F.when(F.size("entities") > 0, _terms(F.col("text"))).alias("terms"))


def _sent(table: DataFrame, words: Column | None = None) -> DataFrame:
    """``table``, to be sent to every task if it is small; ``words`` counts those in a row."""
    held = table.agg(F.sum(words if words is not None else F.lit(1))).first()[0] or 0
    return F.broadcast(table) if held <= SENT_WORDS else table


def _different_texts() -> tuple[list[Column], Column]:
    """Aggregates that are combined before a shuffle, and the number of different texts they tell, up to 64.

    Each sets one bit of 64 for a text, by another part of its hash; they
    hardly ever all take different texts for the same.
    """
    bits = [F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("text_hash", 6 * i).bitwiseAND(63).cast("int"))).alias(f"bits{i}")
            for i in range(4)]
    return bits, F.greatest(*(F.bit_count(f"bits{i}") for i in range(4)))


def disclosing_terms(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Each ``term`` that tells much of an entity's information, and the greatest share that it ``discloses`` of one.

    ``found`` is the ``personal_data`` of the documents. Whole documents are
    looked at, and counts are combined before they are shuffled. The estimate
    of how likely a word makes an entity is lowered by a doubt that fades with
    the number of different texts that have both; copies of one text count once.
    Entities found in the same documents, like the addresses of one list, are
    looked at together.
    """
    bits, texts = _different_texts()
    entity = F.explode(F.array_distinct(F.transform("entities", lambda e: F.xxhash64(e["kind"], F.lower(e["match"])))))
    held = found.filter(F.size("entities") > 0)
    holders = held.select("doc_id", "text_hash", entity.alias("entity"))
    where = F.sum(F.xxhash64("doc_id", "text_hash").cast("decimal(38,0)"))
    entities = reliable_checkpoint(holders.groupBy("entity").agg(F.count("*").alias("with_entity"), where.alias("where")))
    classes = holders.join(entities, "entity").select("doc_id", "text_hash", "with_entity", F.xxhash64("where", "with_entity").alias("entity"))
    classes = classes.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("entity", "with_entity")).alias("entities"))
    rows = held.select("doc_id", "text_hash", "terms").join(classes, ["doc_id", "text_hash"])
    together = (rows.select("text_hash", "terms", F.inline("entities")).select("entity", "with_entity", "text_hash", F.explode("terms").alias("term"))
                .groupBy("entity", "with_entity", "term").agg(F.count("*").alias("together"), *bits).withColumn("texts", texts))
    totals = documents.select(F.explode(_terms(_text())).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    likely = F.col("together") / F.col("n_term") * F.col("texts") / (F.col("texts") + DOUBT)
    # With p as shares of all documents: log(p(e,t) / (p(e) p(t))) / -log p(e).
    information = F.log2(F.lit(float(documents.count())) / F.col("with_entity"))
    judged = together.join(totals, "term").withColumn("likely", likely).filter((F.col("likely") >= LEAST_LIKELY) & (information > 0))
    return (judged.groupBy("term").agg(F.max(1 + F.log2("likely") / information).alias("discloses")).filter(F.col("discloses") >= GENERALISE))


def _marked(documents: DataFrame, disclosing: DataFrame) -> DataFrame:
    """Every place of a disclosing term: ``of``, ``of_text`` and ``terms`` for each different row that has one."""
    rows = documents.select(F.col("doc_id").alias("of"), F.xxhash64(_text()).alias("of_text"), _text().alias("text"))
    removed = F.collect_set(F.when(F.col("discloses") >= REMOVE, F.col("term")))
    held = reliable_checkpoint(rows.select("of", "of_text", F.explode(_terms(F.col("text"))).alias("term")).join(_sent(disclosing), "term")
                               .groupBy("of", "of_text").agg(F.collect_set("term").alias("held"), removed.alias("removed")))
    held = _sent(held.select(F.struct("of", "of_text").alias("row"), "held", "removed"), F.size("held"))
    places = _placed(_pieces(F.col("text"), TERM), lambda match: F.array_contains("held", _term(match)))
    return rows.join(held, F.struct("of", "of_text").eqNullSafe(F.col("row"))).select("of", "of_text", F.transform(places, lambda m: F.struct(
        F.lit("term").alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.array_contains("removed", _term(m["match"])).alias("removed"))).alias("terms")
    ).dropDuplicates(["of", "of_text"])


def find_disclosures(documents: DataFrame) -> DataFrame:
    """Personal data and disclosing words in each row: ``doc_id``, ``text_hash`` and ``spans``.

    Spans have a ``kind`` (``email``, ``ip``, ``card``, ``phone`` or ``term``),
    a ``start`` and ``end`` in code points, end exclusive, and whether a word
    is to be ``removed``; they are ordered by kind as listed, then start. A
    null text has none. Rows are told apart by id and text, so repeated rows
    and ids, or null ones, each get what their own text holds.
    """
    found = reliable_checkpoint(personal_data(documents))
    terms = _marked(documents, reliable_checkpoint(disclosing_terms(documents, found)))
    found = found.drop("terms")
    own = F.transform("entities", lambda e: F.struct(e["kind"].alias("kind"), e["start"].alias("start"), e["end"].alias("end"), F.lit(False).alias("removed")))
    # A word inside a match, such as an address in letters, goes with the match.
    free = F.filter("terms", lambda t: ~F.exists("entities", lambda e: (t["start"] < e["end"]) & (e["start"] < t["end"])))
    return found.join(terms, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text")), "left").select(
        "doc_id", "text_hash", F.concat(own, F.coalesce(free, F.array().cast("array<struct<kind:string,start:int,end:int,removed:boolean>>"))).alias("spans"))


def sanitise(documents: DataFrame) -> DataFrame:
    """The documents with personal data and disclosing words replaced in ``text``; all columns, repeated rows and clean texts stay as they are."""
    of, spans = unused_name(documents, "of"), unused_name(documents, "spans")
    found = find_disclosures(documents).filter(F.size("spans") > 0).dropDuplicates(["doc_id", "text_hash"])
    found = found.select(F.struct("doc_id", "text_hash").alias(of), F.sort_array(F.transform(
        "spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["removed"].alias("removed")))).alias(spans))
    names = F.create_map(*(F.lit(x) for pair in PLACEHOLDERS.items() for x in pair))
    text = F.col("text").cast("string")
    # Overlapping spans leave one placeholder: what starts before "at" is already replaced.
    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")), lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.when(s["start"] < done["at"], done["parts"]).otherwise(F.concat(done["parts"], F.array(
            F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.when(s["removed"], "").otherwise(F.element_at(names, s["kind"]))))).alias("parts")))
    clean = F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    key = F.struct("doc_id", F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash"))
    columns = [F.when(F.col(spans).isNotNull(), clean).otherwise(F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns]
    return documents.join(found, key.eqNullSafe(F.col(of)), "left").select(*columns)
