"""JDBC sources and sinks: the external warehouse and the campaign report table.

``read_pushed_query`` sends a query to the warehouse as a derived table, so the
database evaluates its filters and aggregations, and splits the result into
``num_partitions`` id ranges read by parallel tasks. ``append_report`` appends
rows to a relational report table in one batched write per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_pushed_query(
    spark: SparkSession,
    url: str,
    query: str,
    *,
    partition_column: str = "id",
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read the result of ``query`` from a JDBC database, split by id range.

    ``lower_bound`` and ``upper_bound`` only set the stride of the ranges; rows
    outside them land in the first and last range, so no row is lost.
    """
    opts = dict(properties or {})
    opts["fetchsize"] = str(fetch_size)
    return spark.read.jdbc(
        url=url,
        table=f"({query}) AS pushed",
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=opts,
    )


def id_bounds(df: DataFrame, column: str = "id") -> tuple[int, int]:
    """Smallest and largest id of a table, for ``read_pushed_query`` strides."""
    row = df.agg(F.min(column), F.max(column)).first()
    return int(row[0]), int(row[1])


def append_report(df: DataFrame, url: str, table: str,
                  properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Append ``df`` to the JDBC table ``table``, in batches, one connection per task."""
    opts = dict(properties or {})
    opts["batchsize"] = str(batch_size)
    df.write.jdbc(url=url, table=table, mode="append", properties=opts)
