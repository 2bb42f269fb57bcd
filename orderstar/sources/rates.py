"""Daily exchange-rate load.

The raw rate file has a date and six "local units per US dollar" columns as text.
The load is all or nothing: it refuses the file if a date is not ``yyyy-MM-dd``, a
non-empty rate is not plain number text, is not positive or does not fit
decimal(10,7), or one date carries lines with different values.  Identical repeated
lines count once.  Rates are rounded half away from zero to 7 places, yen to 5.

The table has one row per calendar day, so it is small by construction (it does not
grow with sales volume) and is broadcast into the sales join.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.functions.dates import parse_iso_date
from orderstar.functions.numbers import number_core
from orderstar.schemas import RATE, RATE_COLUMNS, RATE_SCHEMA

log = logging.getLogger(__name__)

# Yen is quoted with 9 decimals and kept to 5; every other currency to 7.
RATE_SCALE = {"usd2jp": 5}


def read_rate_file(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a landed rate file: CSV with a header line, all text; an empty field is NULL."""
    schema = ", ".join(f"{c} string" for c in ["rate_date", *RATE_COLUMNS])
    return spark.read.schema(schema).option("header", "true").option("enforceSchema", "false").csv(path)


class RateFileError(ValueError):
    """The rate file has an invalid or conflicting line; nothing was loaded."""


def _blank(c: Column) -> Column:
    return F.when((c == F.lit("")) | (c == F.lit("null")), F.lit(None).cast("string")).otherwise(c)


def _rate(c: Column, name: str) -> Column:
    scale = RATE_SCALE.get(name, 7)
    rounded = number_core(c).try_cast(T.DecimalType(38, scale))
    return rounded.try_cast(RATE)


def parse_rates(raw: DataFrame) -> DataFrame:
    """Typed lines plus ``_bad``: whether the line has an unparseable date or rate."""
    cells = {c: _blank(F.col(c)) for c in RATE_COLUMNS}
    typed = {c: _rate(cells[c], c) for c in RATE_COLUMNS}
    bad_rate = F.lit(False)
    for c in RATE_COLUMNS:
        bad_rate = bad_rate | (cells[c].isNotNull() & (typed[c].isNull() | (typed[c] <= 0)))
    date = parse_iso_date(F.col("rate_date"))
    return raw.select(
        date.alias("rate_date"),
        *[typed[c].alias(c) for c in RATE_COLUMNS],
        (date.isNull() | bad_rate).alias("_bad"),
        F.col("rate_date").alias("_raw_date"),
    )


def rate_problems(parsed: DataFrame) -> DataFrame:
    """Dates with an invalid line or with lines that disagree (one row per such date).

    Lines of one date agree exactly when the smallest and largest value tuples are
    equal (NULL equal to NULL), which one grouped aggregate decides.
    """
    values = F.struct(*[F.col(c) for c in RATE_COLUMNS])
    return (
        parsed.groupBy("_raw_date")
        .agg(
            F.max(F.col("_bad").cast("int")).alias("invalid"),
            F.min(values).alias("_lo"),
            F.max(values).alias("_hi"),
        )
        .filter((F.col("invalid") > 0) | ~F.col("_lo").eqNullSafe(F.col("_hi")))
        .select("_raw_date", "invalid")
    )


def load_rates(raw: DataFrame) -> DataFrame:
    """Validated rates, one row per day; raises :class:`RateFileError` on any bad line."""
    parsed = parse_rates(raw)
    # One row per day at most, so collecting the (normally empty) problem list is bounded by the calendar.
    problems = rate_problems(parsed).collect()
    if problems:
        detail = ", ".join(
            f"{r['_raw_date']!r} ({'invalid' if r['invalid'] else 'conflicting values'})" for r in problems[:5]
        )
        if len(problems) > 5:
            detail += f" and {len(problems) - 5} more dates"
        raise RateFileError(f"rate file refused: {detail}")
    return parsed.drop("_bad", "_raw_date").dropDuplicates(["rate_date"])


def rates_or_none(raw: DataFrame) -> DataFrame:
    """Validated rates, or an empty rate table when the file is refused.

    A refused file changes nothing, so a fresh warehouse has no rates and curated
    rows keep NULL rates and US-dollar amounts, exactly as for days without a rate.
    """
    try:
        return load_rates(raw)
    except RateFileError as exc:
        log.warning("%s; continuing without these rates", exc)
        return raw.sparkSession.range(0).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in RATE_SCHEMA.fields]
        )


def _rate_sql(c: str) -> str:
    scale = RATE_SCALE.get(c, 7)
    cell = f"CASE WHEN {c} = '' OR {c} = 'null' THEN NULL ELSE {c} END"
    core = rf"CASE WHEN regexp_matches({cell}, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$') THEN regexp_extract({cell}, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) END"
    return f"TRY_CAST(TRY_CAST({core} AS DECIMAL(38,{scale})) AS DECIMAL(10,7))"


# DuckDB statement of the validated rate table: one row per day, or no rows at
# all when any line is invalid or a day has conflicting lines (the file is refused).
_CELL = "CASE WHEN {c} = '' OR {c} = 'null' THEN NULL ELSE {c} END"
FX_RATES_SQL = (
    "WITH lines AS (SELECT rate_date AS raw_date, "
    "CASE WHEN regexp_full_match(rate_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(rate_date, '%Y-%m-%d') AS DATE) END AS rate_date, "
    + ", ".join(f"{_rate_sql(c)} AS {c}" for c in RATE_COLUMNS)
    + ", "
    + " OR ".join(
        f"(({_CELL.format(c=c)}) IS NOT NULL AND (({_rate_sql(c)}) IS NULL OR ({_rate_sql(c)}) <= 0))" for c in RATE_COLUMNS
    )
    + " AS bad_cell FROM fx_rates), "
    "problems AS (SELECT raw_date FROM lines GROUP BY raw_date HAVING bool_or(rate_date IS NULL OR coalesce(bad_cell, false)) "
    "OR count(DISTINCT {" + ", ".join(f"'{c}': {c}" for c in RATE_COLUMNS) + "}) > 1) "
    "SELECT DISTINCT rate_date, " + ", ".join(RATE_COLUMNS) + " FROM lines WHERE NOT EXISTS (SELECT 1 FROM problems)"
)
