"""Writers for result tables and period series.

* ``save_table``: replace a whole table (a feature base table, a report).
* ``replace_partitions``: rewrite only the partitions present in the data
  (a month of a series, a day of the event log); other partitions stay.
* ``append_rows``: add rows to an append-only table (campaign groups, reports).

Each writer returns the table read back from storage, so callers continue from
the stored copy and the lineage that produced it is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_parquet_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_back(df: DataFrame, path: str) -> DataFrame:
    """The table stored at ``path``, with ``df``'s column types and order.

    Partition columns take their declared types instead of types guessed from
    folder names.
    """
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing any earlier copy."""
    df.write.mode("overwrite").parquet(path)
    return read_back(df, path)


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str],
                       cluster: bool = False) -> DataFrame:
    """Rewrite the partitions of ``path`` that ``df`` holds rows for.

    Uses dynamic partition overwrite, so a rerun of a period replaces that
    period's files and leaves all other periods as they are. Rows are
    rebalanced by partition before the write: small partitions get one file,
    large ones are split over several tasks by their size. ``cluster`` always
    gathers each partition's rows into one task; use it for metric series,
    whose partitions are small, and not for event-grain tables.
    """
    columns = [F.col(c) for c in partition_cols]
    df = df.repartition(*columns) if cluster else df.hint("rebalance", *columns)
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))
    return read_back(df, path)


def append_rows(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Append ``df`` to the Parquet table at ``path``."""
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return read_back(df, path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a small series as CSV with a header row, replacing the folder at ``path``."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV files with a header row and a declared schema (no inference)."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
