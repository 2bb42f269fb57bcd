"""Small projection and filter helpers, usable with ``DataFrame.transform``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL never passes."""
    return df.filter(F.col(column) == F.lit(value))


def tag_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add constant columns (folded into literals by the optimizer)."""
    return df.withColumns({name: F.lit(v) for name, v in values.items()})


def project_exprs(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expression strings, one expression per column."""
    return df.withColumns({name: F.expr(e) for name, e in exprs.items()})


def conform_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename: ``{target: source}`` in target order."""
    return df.select(*[F.col(src).alias(dst) for dst, src in mapping.items()])
