"""Text helpers: missing-value markers and product-key splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product keys read brand/model/colour/memory.
KEY_SEPARATOR = "/"
KEY_PARTS = ["brand", "model", "color", "memory"]


def blank_to_null(c: Column) -> Column:
    """Empty text or the exact text ``null`` becomes NULL (the CSV export's missing-value markers)."""
    return F.when((c == F.lit("")) | (c == F.lit("null")), F.lit(None).cast("string")).otherwise(c)


def split_key(c: Column) -> dict[str, Column]:
    """Parts 1-4 of a ``/``-separated key, unchanged; a missing part is NULL, further parts are ignored."""
    parts = F.split(c, KEY_SEPARATOR, -1)
    return {name: F.get(parts, i) for i, name in enumerate(KEY_PARTS)}


def part_count(c: Column) -> Column:
    return F.size(F.split(c, KEY_SEPARATOR, -1))


def brand_of(c: Column) -> Column:
    return F.get(F.split(c, KEY_SEPARATOR, -1), 0)
