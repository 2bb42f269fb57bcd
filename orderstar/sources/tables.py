"""Reading the named input tables of a folder (one Parquet file or directory per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderstar.session import fresh_folder


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def register_views(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Register the named tables of ``folder`` as temporary views, for ``spark.sql``."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to a new shared folder and read them back.

    Later steps then neither compute them again nor depend on the disk of an executor that may be lost.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
