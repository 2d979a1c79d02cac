"""Tables that grow by runs, whose rows become visible together.

A run first writes its rows to folders of its own and then adds one line to the
list of finished runs. Readers look only at runs on that list, so a run that
breaks off leaves nothing half done: its folders are never read, and the next run
starts from the last finished one. Nothing stored is changed or removed. A table
whose rows are corrected holds every version; ``newest`` picks the last.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.sources.sinks import read_parquet_or_none


class Run:
    """One run in progress: ``add`` rows to tables, then ``finish``."""

    def __init__(self, store: RunStore):
        self.store = store
        self.number = len(store.finished) + 1
        self.folder = f"{self.number:06d}-{uuid.uuid4().hex[:12]}"
        self.tables: list[str] = []

    def add(self, table: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` for ``table`` and return the whole table as it will be after this run."""
        path = f"{self.store.path}/{table}/{self.folder}"
        rows.withColumn("run", F.lit(self.number)).write.parquet(path)
        self.tables.append(table)
        return self.store.read(table, [path])

    def finish(self, **facts) -> None:
        """Make the run's rows visible, with ``facts`` (JSON values) that the next run wants to know."""
        line = [(self.number, self.folder, self.tables, json.dumps(facts))]
        (self.store.spark.createDataFrame(line, "run int, folder string, tables array<string>, facts string")
         .coalesce(1).write.mode("append").parquet(f"{self.store.path}/finished"))


class RunStore:
    """The tables under ``path`` as the finished runs left them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        lines = read_parquet_or_none(spark, f"{self.path}/finished")
        # One line for each run.
        self.finished = [] if lines is None else lines.orderBy("run").collect()

    def read(self, table: str, more: Sequence[str] = (), last_only: bool = False) -> DataFrame | None:
        """All rows of ``table`` with the number of their ``run``, or those of the last run; None if there are none yet."""
        paths = [f"{self.path}/{table}/{line.folder}" for line in self.finished if table in line.tables]
        paths = [*(paths[-1:] if last_only else paths), *more]
        return self.spark.read.parquet(*paths) if paths else None

    def facts(self) -> dict:
        """What the last finished run noted."""
        return json.loads(self.finished[-1].facts) if self.finished else {}

    def begin(self) -> Run:
        return Run(self)


def newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last stored version of each row, without its ``run``."""
    values = [c for c in rows.columns if c not in (*keys, "run")]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "run").alias("_last"))
    return last.select(*keys, "_last.*")
