"""Typed load of staged feed records.

A staged record is one record read from a landed file: its market, file lineage
(path, position in the file, modification time) and sixteen business fields as
text.  Loading it:

* counts each record once: a file staged twice repeats its records verbatim, and
  ``(file_path, file_row)`` identifies a record's content;
* in markets whose files write missing values as empty text or ``null`` (the CSV
  export), turns those into NULL;
* parses quantity, amounts and order date; a non-NULL value that fails to parse
  rejects the record, and each failing field becomes one reject row;
* renames ``phone`` to ``contact_no``.

Everything is one projection over the records plus one map-side-combined
de-duplication, so it runs in whatever partitioning the scan gives.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.functions.dates import month_start, parse_iso_date
from orderstar.functions.numbers import parse_decimal, parse_whole
from orderstar.functions.text import blank_to_null
from orderstar.markets import MARKETS, Market
from orderstar.schemas import BUSINESS_FIELDS, MONEY_FIELDS, SOURCE_COLUMNS

REJECTS = "_rejects"
OK = "_loads"
# Staged records may carry these two: the raw text of a record that could not be split into fields, and why a
# whole file could not be read (one row stands for the file). Neither kind loads.
MALFORMED = "_malformed"
REFUSED = "_refused"


def distinct_records(staged: DataFrame) -> DataFrame:
    """One row per (file_path, file_row).

    Rows equal in (file_path, file_row) are verbatim copies, so a distinct over the
    whole record removes exactly the repeats.  It plans as a hash aggregate that
    Spark combines map-side: a record staged many times sends at most one copy per
    task through the shuffle.
    """
    return staged.distinct()


def _typed(field: str, raw: Column) -> Column:
    if field == "order_quantity":
        return parse_whole(raw)
    if field in MONEY_FIELDS:
        return parse_decimal(raw, 10, 2)
    if field == "order_dt":
        return parse_iso_date(raw)
    return raw


PARSED_FIELDS = ["order_quantity"] + MONEY_FIELDS + ["order_dt"]


def parse_records(records: DataFrame, markets: Iterable[Market] | None = None) -> DataFrame:
    """Typed columns plus ``_loads``: whether every given value parsed.

    ``records`` has the staged layout (market, lineage, business fields as text).
    The parsed fields (quantity, amounts, order date) must be present, since they
    decide whether a record loads; other text fields are carried when present.
    The raw text of parsed fields is kept for records that do not load, for the reject
    list (see ``reject_rows``), and pruned by Spark wherever it is not used.  The work is done in layers --
    cleaned text, typed values, the load flag -- so each expression is evaluated once.
    """
    markets = list(markets or MARKETS.values())
    blank_markets = [m.code for m in markets if m.blank_is_null]
    in_blank_market = F.col("market").isin(blank_markets) if blank_markets else F.lit(False)
    fields = [f for f in BUSINESS_FIELDS if f in records.columns]
    unread = [c for c in (MALFORMED, REFUSED) if c in records.columns]
    lineage = ["market", "file_path", "file_row", "file_modified", *unread]
    # Text as the load sees it: NULL markers of the market's export format removed.
    text = records.select(
        *lineage,
        *[F.col(f).alias(f"_raw_{f}") for f in PARSED_FIELDS],
        *[F.when(in_blank_market, blank_to_null(F.col(f))).otherwise(F.col(f)).alias(f) for f in fields],
    )
    typed = text.select(
        *lineage,
        *[F.col(f"_raw_{f}") for f in PARSED_FIELDS],
        *[F.col(f) for f in fields if f not in PARSED_FIELDS],
        *[F.col(f).isNotNull().alias(f"_given_{f}") for f in PARSED_FIELDS],
        *[_typed(f, F.col(f)).alias(f) for f in PARSED_FIELDS],
    )
    # A record loads when no given value fails; a plain boolean keeps the filter in generated code.
    ok = None
    for f in PARSED_FIELDS:
        good = ~(F.col(f"_given_{f}") & F.col(f).isNull())
        ok = good if ok is None else ok & good
    for c in unread:
        ok = ok & F.col(c).isNull()
    out = [F.col(c) for c in lineage]
    for f in fields:
        out.append(F.col(f).alias("contact_no" if f == "phone" else f))
    out += [F.when(~ok, F.col(f"_raw_{f}")).alias(f"_raw_{f}") for f in PARSED_FIELDS]
    out += [F.col(f"_given_{f}") for f in PARSED_FIELDS]
    out.append(ok.alias(OK))
    return typed.select(*out)


def _failures() -> Column:
    """(column_name, raw_value) of every given value that failed to parse, for rejected records."""
    return F.filter(
        F.array(
            *[
                F.when(
                    F.col(f"_given_{f}") & F.col(f).isNull(),
                    F.struct(F.lit(f).alias("column_name"), F.col(f"_raw_{f}").alias("raw_value")),
                )
                for f in PARSED_FIELDS
            ]
        ),
        lambda x: x.isNotNull(),
    )


def parse_feed(staged: DataFrame, markets: Iterable[Market] | None = None) -> DataFrame:
    return parse_records(distinct_records(staged), markets)


def loaded_rows(parsed: DataFrame) -> DataFrame:
    """Records whose fields all parse, in the source layout without the surrogate key."""
    cols = [c for c in SOURCE_COLUMNS if c != "sales_order_key" and c in parsed.columns]
    return parsed.filter(F.col(OK)).select(*cols)


def _text_or_null(parsed: DataFrame, column: str) -> Column:
    return F.col(column) if column in parsed.columns else F.lit(None).cast("string")


def _readable(parsed: DataFrame) -> Column:
    return _text_or_null(parsed, MALFORMED).isNull() & _text_or_null(parsed, REFUSED).isNull()


def _rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col(OK) & _readable(parsed)).withColumn(REJECTS, _failures())


def reject_rows(parsed: DataFrame) -> DataFrame:
    """One row per record and failing field: file, row, market, column name and raw text.

    A malformed record has one row without a column name, with the text of the whole record.
    """
    columns = ["file_path", "file_row", "market", "column_name", "raw_value"]
    rejects = _rejected(parsed).select("file_path", "file_row", "market", F.inline(REJECTS)).select(*columns)
    if MALFORMED not in parsed.columns:
        return rejects
    malformed = parsed.filter(F.col(MALFORMED).isNotNull())
    return rejects.union(malformed.select("file_path", "file_row", "market", F.lit(None).cast("string"), MALFORMED))


def rejects_by_first_column(parsed: DataFrame) -> DataFrame:
    """Rejected records per market, file and order month, each counted once under its first failing column."""
    return (
        _rejected(parsed)
        .groupBy(
            "market",
            "file_path",
            month_start(F.col("order_dt")).alias("month_start"),
            F.col(REJECTS)[0]["column_name"].alias("first_failed_column"),
        )
        .agg(F.count(F.lit(1)).alias("rejected_records"))
    )


def first_errors(parsed: DataFrame) -> DataFrame:
    """Per file: the first record that does not load and why; a file that could not be read has no line."""
    failure = _failures()[0]
    error = F.coalesce(
        _text_or_null(parsed, REFUSED),
        F.when(_text_or_null(parsed, MALFORMED).isNotNull(), F.lit("malformed record")),
        F.format_string("%s: cannot parse '%s'", failure["column_name"], failure["raw_value"]),
    )
    bad = parsed.filter(~F.col(OK)).select("file_path", "file_row", error.alias("error"))
    first = bad.groupBy("file_path").agg(F.min(F.struct("file_row", "error")).alias("f"))
    return first.select("file_path", F.col("f.file_row").alias("error_line"), F.col("f.error").alias("first_error"))


def file_reconcile(staged: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: staged records, loaded and rejected records, and verbatim repeats.

    ``staged_rows = loaded_rows + rejected_rows`` holds by construction, plus ``malformed_rows``
    where the records tell which are malformed; a file that could not be read counts no rows. The
    counts come from partial aggregates, so no file's rows meet in one task.
    """
    raw = staged.groupBy("file_path").agg(F.count(F.lit(1)).alias("_raw_rows"))
    read = _text_or_null(parsed, REFUSED).isNull()
    per_file = parsed.groupBy("file_path").agg(
        F.first("market").alias("market"),
        F.max("file_modified").alias("file_modified"),
        F.count(F.lit(1)).alias("_records"),
        F.count(F.when(read, True)).alias("staged_rows"),
        F.count(F.when(F.col(OK), True)).alias("loaded_rows"),
        F.count(F.when(~F.col(OK) & _readable(parsed), True)).alias("rejected_rows"),
        F.count(_text_or_null(parsed, MALFORMED)).alias("malformed_rows"),
    )
    return per_file.join(raw, "file_path").select(
        "file_path",
        "market",
        "file_modified",
        F.col("staged_rows").cast(T.LongType()),
        F.col("loaded_rows").cast(T.LongType()),
        F.col("rejected_rows").cast(T.LongType()),
        (F.col("_raw_rows") - F.col("_records")).cast(T.LongType()).alias("repeated_rows"),
        *([F.col("malformed_rows")] if MALFORMED in parsed.columns else []),
    )


def _text_sql(field: str) -> str:
    return f"CASE WHEN market = 'IN' AND ({field} = '' OR {field} = 'null') THEN NULL ELSE {field} END AS {field}"


_NUMBER_SQL = r"'^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$'"


def _typed_sql(field: str) -> str:
    core = f"CASE WHEN regexp_matches({field}, {_NUMBER_SQL}) THEN regexp_extract({field}, {_NUMBER_SQL}, 1) END"
    if field == "order_quantity":
        return f"TRY_CAST(TRY_CAST({core} AS DECIMAL(38,0)) AS BIGINT)"
    if field == "order_dt":
        return (
            f"CASE WHEN regexp_full_match({field}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substr({field}, 1, 4) <> '0000' "
            f"THEN TRY_CAST(try_strptime({field}, '%Y-%m-%d') AS DATE) END"
        )
    return f"TRY_CAST({core} AS DECIMAL(10,2))"


# DuckDB statement of the typed load: parsed records of order_feed with a
# ``rejects`` count, one row per distinct record.  Used to check the Spark load.
PARSED_FEED_SQL = (
    "WITH records AS (SELECT DISTINCT * FROM order_feed), txt AS (SELECT market, file_path, file_row, file_modified, "
    + ", ".join(_text_sql(f) for f in BUSINESS_FIELDS)
    + " FROM records) SELECT market, file_path, file_row, file_modified, "
    + ", ".join(
        f"{_typed_sql(f)} AS {f}" if f in PARSED_FIELDS else (f"{f} AS contact_no" if f == "phone" else f)
        for f in BUSINESS_FIELDS
    )
    + ", "
    + " + ".join(
        f"CASE WHEN {f} IS NOT NULL AND ({_typed_sql(f)}) IS NULL THEN 1 ELSE 0 END" for f in PARSED_FIELDS
    )
    + " AS rejects, "
    + "list_filter(["
    + ", ".join(
        f"CASE WHEN {f} IS NOT NULL AND ({_typed_sql(f)}) IS NULL THEN {{'column_name': '{f}', 'raw_value': {f}}} END"
        for f in PARSED_FIELDS
    )
    + "], lambda x: x IS NOT NULL) AS reject_list FROM txt"
)

# Loaded rows (all fields parse), source layout without the surrogate key.
LOADED_FEED_SQL = (
    "SELECT " + ", ".join(c for c in SOURCE_COLUMNS if c != "sales_order_key") + f" FROM ({PARSED_FEED_SQL}) WHERE rejects = 0"
)

# Reject rows: one per record and failing field, with the raw staged text.
LOAD_REJECTS_SQL = (
    "SELECT file_path, file_row, market, r.column_name AS column_name, r.raw_value AS raw_value "
    "FROM (SELECT file_path, file_row, market, unnest(reject_list) AS r FROM (" + PARSED_FEED_SQL + "))"
)

REJECTED_ORDERS_BY_REASON_SQL = (
    "SELECT market, file_path, CAST(date_trunc('month', order_dt) AS DATE) AS month_start, "
    "reject_list[1].column_name AS first_failed_column, CAST(count(*) AS BIGINT) AS rejected_records "
    f"FROM ({PARSED_FEED_SQL}) WHERE rejects > 0 GROUP BY ALL"
)
