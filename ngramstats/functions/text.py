"""Column expressions for turning raw text into words and n-grams.

Every function here takes and returns ``Column`` objects built from Spark
built-ins, so they stay inside whole-stage code generation and never call
back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A physical line ends at CRLF, CR or LF (tried in that order).
LINE_BREAK = r"\r\n|\r|\n"
# Code points that are not ASCII letters or digits separate words.
NON_ALNUM = "[^a-zA-Z0-9]"
# A word as typed. Looking for words is several times faster than looking for what separates them.
WORD = "[a-zA-Z0-9]+"
# Characters stripped from the ends of stored fields: U+0000 to U+0020.
CONTROL_OR_SPACE_ENDS = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# An optional sign followed by decimal digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A well-formed prefix: two runs of lower-case ASCII letters or digits joined by one space.
TWO_WORD_PREFIX = r"^[a-z0-9]+ [a-z0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_lines(value: Column | str) -> Column:
    """Split a record into its physical lines.

    Breaks are CRLF, CR or LF. A final break adds no line, so ``'a\\n'`` is one
    line and ``''`` is none. A null record gives null (no lines when exploded).
    """
    parts = F.split(_col(value), LINE_BREAK, -1)
    return F.when(F.element_at(parts, -1) == F.lit(""),
                  F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def normalize_text(line: Column | str) -> Column:
    """Each code point other than ASCII letters and digits becomes one space,
    the ends are trimmed, then letters are lower-cased.

    Replacing before lower-casing matters: ``'İstanbul'`` gives ``'stanbul'``.
    Inner runs of spaces are kept.
    """
    return F.lower(F.trim(F.regexp_replace(_col(line), NON_ALNUM, " ")))


def squeezed_form(line: Column | str) -> Column:
    """A line's tokens joined by single spaces: runs of non-alphanumerics
    become one space, the ends are trimmed and letters lower-cased."""
    return F.lower(F.array_join(F.regexp_extract_all(_col(line), F.lit(WORD), F.lit(0)), " "))


def tokenize(line: Column | str) -> Column:
    """The word tokens of a line: maximal runs of ASCII letters and digits,
    lower-cased. Never yields an empty token; an empty line gives ``[]``."""
    squeezed = squeezed_form(line)
    return F.when(squeezed == F.lit(""), F.array().cast("array<string>")) \
        .otherwise(F.split(squeezed, " ", -1))


def line_form(tokens: Column | str) -> Column:
    """A line's tokens joined by single spaces (its case- and punctuation-free form)."""
    return F.array_join(_col(tokens), " ")


def ngram_order(ngram: Column | str) -> Column:
    """Number of parts of an n-gram split on single spaces."""
    return F.size(F.split(_col(ngram), " ", -1)).cast("int")


def format_fraction(cnt: Column | str, total: Column | str) -> Column:
    """The unreduced text ``cnt/total``, e.g. ``'6/14'``."""
    return F.concat_ws("/", _col(cnt).cast("string"), _col(total).cast("string"))


def strip_control(s: Column | str) -> Column:
    """Remove characters U+0000..U+0020 from both ends."""
    return F.regexp_replace(_col(s), CONTROL_OR_SPACE_ENDS, "")


def parse_int64(s: Column | str) -> Column:
    """Parse an optional sign plus digits as a signed 64-bit integer.

    Anything else (decimals, fractions, inner blanks, overflow) gives null,
    whatever the session's ANSI setting.
    """
    c = _col(s)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def is_two_word_prefix(prefix: Column | str) -> Column:
    """True iff the prefix is two non-empty runs of ``[a-z0-9]`` joined by one space."""
    return F.coalesce(_col(prefix).rlike(TWO_WORD_PREFIX), F.lit(False))


def fold_prefix(prefix: Column | str) -> Column:
    """Fold a typed prefix into a lookup key: strip U+0000..U+0020 from the ends,
    squeeze inner runs of them into one space, lower-case ASCII letters only.
    Returns null for a null prefix."""
    stripped = F.regexp_replace(strip_control(prefix), r"[\x00-\x20]+", " ")
    return F.translate(stripped, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def normalize_path(path: Column | str) -> Column:
    """Drop a leading ``scheme://authority`` and then trailing slashes.

    Case is kept; ``hdfs://nn:8020/a/b/`` gives ``/a/b``.
    """
    no_scheme = F.regexp_replace(_col(path), r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*", "")
    return F.regexp_replace(no_scheme, r"/+$", "")


def path_inside(a: Column, b: Column) -> Column:
    """True iff normalized path ``a`` equals ``b`` or lies below it."""
    return (a == b) | a.startswith(F.concat(b, F.lit("/")))


def count_non_ascii(line: Column | str) -> Column:
    """Number of code points above U+007F."""
    c = _col(line)
    return (F.char_length(c) - F.char_length(F.regexp_replace(c, r"[^\x00-\x7F]", ""))).cast("int")
