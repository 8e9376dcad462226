"""N-gram analytics on large text corpora, built on Spark DataFrames.

The library normalizes and tokenizes lines of text, counts every one-, two-
and three-word sequence, reports each one's share of its order's total, and
answers which word most often follows a two-word prefix. It also reads,
checks and repairs the text outputs that model runs store.
"""

__version__ = "0.1.0"
