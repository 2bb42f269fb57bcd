"""Warehouse tables stored as Parquet directories addressed by path.

Layout below the warehouse root::

    source/sales/load_id=<n>/market=<m>/        typed source rows of each load
    audit/rejects/load_id=<n>/market=<m>/       rejected field values of each load
    audit/load_history/load_id=<n>/             one row per file and load
    audit/curate_runs/                          per-run counts of undated and rate-less rows
    common/exchange_rate/                       validated daily rates (replaced whole)
    curated/sales/country=<c>/order_month=<m>/  curated rows
    consumption/<dimension>/                    insert-only dimensions
    consumption/sales_fact/country=<c>/order_month=<m>/

A load writes its own ``load_id`` directory with a plain overwrite, so a retried
load replaces its partial output.  Curated and fact partitions are replaced with
dynamic partition overwrite, so a rebuild touches only the partitions it recomputes.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.schemas import CURATED_SCHEMA, FACT_SCHEMA, RATE_SCHEMA, REJECT_SCHEMA, SOURCE_SCHEMA

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("first_error", T.StringType()),
        T.StructField("error_line", T.LongType()),
        T.StructField("market", T.StringType()),
        T.StructField("file_modified", T.TimestampNTZType()),
        T.StructField("staged_rows", T.LongType()),
        T.StructField("loaded_rows", T.LongType()),
        T.StructField("rejected_rows", T.LongType()),
        T.StructField("repeated_rows", T.LongType()),
        T.StructField("max_key", T.LongType()),
        T.StructField("malformed_rows", T.LongType()),
    ]
)

CURATE_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_at", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("order_month", T.StringType()),
        T.StructField("curated_rows", T.LongType()),
        T.StructField("rows_without_rate", T.LongType()),
        T.StructField("undated_rows", T.LongType()),
    ]
)

DIMENSION_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_no", T.IntegerType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("members_total", T.LongType()),
    ]
)

HELD_DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("run_at", T.TimestampNTZType()),
        T.StructField("market", T.StringType()),
        T.StructField("order_dt", T.DateType()),
        T.StructField("file_modified", T.TimestampNTZType()),
        T.StructField("delivery_rows", T.LongType()),
        T.StructField("largest_rows", T.LongType()),
    ]
)

PARTITIONED_CURATED = T.StructType(CURATED_SCHEMA.fields + [T.StructField("order_month", T.StringType())])
PARTITIONED_FACT = T.StructType(
    FACT_SCHEMA.fields
    + [T.StructField("country", T.StringType()), T.StructField("order_month", T.StringType())]
)
PARTITIONED_SOURCE = T.StructType(SOURCE_SCHEMA.fields + [T.StructField("load_id", T.LongType())])
PARTITIONED_REJECTS = T.StructType(REJECT_SCHEMA.fields + [T.StructField("load_id", T.LongType())])

LOADED_STATUSES = ("LOADED", "PARTIALLY_LOADED")

# How many files of different partitions a task may have open at once; beyond that Spark sorts its rows first.
OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame with ``schema``, built in the JVM (no Python data)."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def balanced(df: DataFrame, partition_by: list[str], sort_by: list[str] | None = None) -> DataFrame:
    """Group rows by their table partition before a partitioned write.

    The rebalance hint hash-partitions on the partition columns and lets adaptive
    execution split a partition that is too large (a busy month) over several
    tasks and merge small ones, so files are neither tiny nor a single huge one.
    """
    out = df.hint("rebalance", *partition_by)
    return out.sortWithinPartitions(*partition_by, *(sort_by or []))


def order_month(d) -> "F.Column":
    """Partition value of an order date: ``yyyy-MM``."""
    return F.date_format(d, "yyyy-MM")


class Warehouse:
    """Paths and typed reads of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # paths
    @property
    def source(self) -> str:
        return f"{self.root}/source/sales"

    @property
    def rejects(self) -> str:
        return f"{self.root}/audit/rejects"

    @property
    def history(self) -> str:
        return f"{self.root}/audit/load_history"

    @property
    def curate_runs(self) -> str:
        return f"{self.root}/audit/curate_runs"

    @property
    def held_deliveries(self) -> str:
        return f"{self.root}/audit/held_deliveries"

    @property
    def dimension_runs(self) -> str:
        return f"{self.root}/audit/dimension_runs"

    @property
    def rates(self) -> str:
        return f"{self.root}/common/exchange_rate"

    @property
    def curated(self) -> str:
        return f"{self.root}/curated/sales"

    @property
    def fact(self) -> str:
        return f"{self.root}/consumption/sales_fact"

    def dimension(self, name: str) -> str:
        return f"{self.root}/consumption/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    # reads
    def read(self, path: str, schema: T.StructType) -> DataFrame:
        """The table at ``path`` with its declared schema; an empty table if it was never written."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return empty_table(self.spark, schema)
            raise

    def read_source(self) -> DataFrame:
        return self.read(self.source, PARTITIONED_SOURCE)

    def read_rejects(self) -> DataFrame:
        return self.read(self.rejects, PARTITIONED_REJECTS)

    def read_history(self) -> DataFrame:
        return self.read(self.history, HISTORY_SCHEMA)

    def read_rates(self) -> DataFrame:
        return self.read(self.rates, RATE_SCHEMA)

    def read_curated(self) -> DataFrame:
        return self.read(self.curated, PARTITIONED_CURATED)

    def read_fact(self) -> DataFrame:
        return self.read(self.fact, PARTITIONED_FACT)

    def read_curate_runs(self) -> DataFrame:
        return self.read(self.curate_runs, CURATE_RUN_SCHEMA)

    def read_held_deliveries(self) -> DataFrame:
        return self.read(self.held_deliveries, HELD_DELIVERY_SCHEMA)

    def read_dimension_runs(self) -> DataFrame:
        return self.read(self.dimension_runs, DIMENSION_RUN_SCHEMA)

    # writes
    def replace_partitions(
        self, df: DataFrame, path: str, partition_by: list[str], sort_by: list[str] | None = None
    ) -> None:
        """Replace exactly the partitions present in ``df`` (dynamic partition overwrite)."""
        (
            balanced(df, partition_by, sort_by)
            .write.option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .partitionBy(*partition_by)
            .parquet(path)
        )

    def replace(
        self, df: DataFrame, path: str, partition_by: list[str] | None = None, sort_by: list[str] | None = None
    ) -> None:
        writer = (balanced(df, partition_by, sort_by) if partition_by else df).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    def replace_unshuffled(self, df: DataFrame, path: str, partition_by: list[str], most_values: int = 16) -> None:
        """Like :meth:`replace`, but every task writes the rows it has, so no row is shuffled or sorted.

        For few partition values, as each task writes a file per value it meets. A task that meets more than
        ``most_values`` sorts its remaining rows.
        """
        conf = df.sparkSession.conf
        before = conf.get(OPEN_WRITERS)
        conf.set(OPEN_WRITERS, str(most_values))
        try:
            df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        finally:
            conf.set(OPEN_WRITERS, before)

    def append(self, df: DataFrame, path: str) -> None:
        df.write.mode("append").parquet(path)
