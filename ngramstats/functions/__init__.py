"""Scalar column functions: text normalization, tokens, parsing, paths."""

from ngramstats.functions.text import (
    count_non_ascii,
    fold_prefix,
    format_fraction,
    is_two_word_prefix,
    line_form,
    ngram_order,
    normalize_path,
    normalize_text,
    parse_int64,
    path_inside,
    split_lines,
    squeezed_form,
    strip_control,
    tokenize,
)

__all__ = [
    "count_non_ascii",
    "fold_prefix",
    "format_fraction",
    "is_two_word_prefix",
    "line_form",
    "ngram_order",
    "normalize_path",
    "parse_int64",
    "path_inside",
    "split_lines",
    "squeezed_form",
    "strip_control",
]
