"""Clean a document corpus: drop poor texts, templated lines, near copies and leaks, then mix the sources.

``STAGES`` are functions of ``(spark, docs, data_dir)``; each works on the
documents that the one before it kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import contamination, corpus, line_templates, mixing, near_duplicates, quality


def _beside(docs: DataFrame, stage: Callable[[DataFrame], DataFrame], *added: str) -> DataFrame:
    """The columns of ``docs`` after ``stage``, whose ``added`` columns don't take the place of columns so named."""
    own = {name: f"own_{name}" for name in added if name in docs.columns}
    return stage(docs.withColumnsRenamed(own)).select(*[F.col(own.get(name, name)).alias(name) for name in docs.columns])


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, corpus.read(spark, data_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= quality.GOOD)


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated lines; those of which nothing is left go."""
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return _beside(docs, lambda rows: (line_templates.drop_repeated_lines(rows).where("n_dropped = 0 OR text != ''")
                                       .withColumn("n_chars", n_chars)), "n_lines", "n_dropped")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    copies = near_duplicates.group_near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = corpus.read(spark, data_dir, "benchmark")
    return _beside(docs, lambda rows: contamination.find_leaks(rows, benchmark).where(F.size("leaks") == 0), "leaks")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the training mix, each with its number of ``copies``."""
    return mixing.mix_sources(docs).where("copies > 0")


STAGES = [("quality", good_texts), ("lines", without_boilerplate), ("near_duplicates", one_of_each),
          ("contamination", unseen_benchmarks), ("mixing", mixed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = corpus.read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = corpus.saved(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
