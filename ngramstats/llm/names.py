"""Names for helper columns that stand beside a caller's own columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(table: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores before it as long as the table has a column of that name."""
    taken = {c.lower() for c in table.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
