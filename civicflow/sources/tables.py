"""Reading and writing the Parquet tables that hold each layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from civicflow.session import ship_to_workers


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Also makes sure executors can import this package, since jobs built on
    the table may run its Arrow-batched helpers.
    """
    ship_to_workers(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table folder this package owns, creating it empty on first use.

    An empty append creates the folder without adding rows, so the read that
    follows never fails on a table that has not been written yet.
    """
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def append(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table folder."""
    df.write.mode("append").parquet(path)
