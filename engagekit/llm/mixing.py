"""Mixing sources to target weights with nested hash thresholds.

Every document gets a hash of its id. A source that is to contribute a part of
its words keeps the documents whose hash lies below a threshold, so the choice
is a plain filter that any rerun repeats. The threshold comes from histograms
of words by source and leading hash bits: find the bucket in which the budget
runs out, split only that bucket by the next bits, and so on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.llm import corpus

#: Hash bits per histogram level, and number of levels.
LEVEL_BITS = 10
LEVELS = 3


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, max_repeats: int) -> DataFrame:
    """Words each source should contribute.

    ``sources`` has ``source, source_size``, a row for each source. Sources in
    code-point order (null last) take ``weights`` in turn and divide ``share``
    times all words. No target exceeds ``max_repeats`` times its source; what
    is cut off goes to the others by weight. With a common level L, each target
    is the smaller of its cap and L times its weight: sorted by cap over
    weight, the level that uses the whole budget is the largest of those
    obtained by holding each prefix of sources at its cap.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(in_order) - 1) % len(weights) + 1)
    capped_before = F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    return (sources
            .withColumn("weight", weight)
            .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("level", (budget - capped_before) / weight_left)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def _same_source(left: str, right: str):
    return F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole copies of every document, and the hash below which one more is taken."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = (targets.withColumn("copies", whole)
             .withColumn("left", F.col("target") - F.col("copies") * F.col("source_size"))
             .withColumn("prefix", F.lit(0).cast("long")))
    for level in range(1, LEVELS + 1):
        shift = LEVEL_BITS * (LEVELS - level)
        inside = (sized.alias("d").join(found.alias("t"), _same_source("d", "t")
                                        & (F.shiftright("d.hash", shift + LEVEL_BITS) == F.col("t.prefix")))
                  .groupBy("d.source", F.shiftright("d.hash", shift).alias("bucket")).agg(F.sum("d.size").alias("words")))
        before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
        cut = (inside.withColumn("before", before).alias("b").join(found.alias("t"), _same_source("b", "t"))
               .where(F.col("b.before") <= F.col("t.left"))
               .groupBy("b.source").agg(F.max(F.struct("b.bucket", "b.before", "b.words")).alias("cut")))
        found = (found.alias("t").join(cut.alias("c"), _same_source("t", "c"), "left")
                 .select("t.source", "t.source_size", "t.target", "t.copies",
                         (F.col("t.left") - F.coalesce("c.cut.before", F.lit(0))).alias("left"),
                         F.coalesce("c.cut.bucket", F.shiftleft("t.prefix", LEVEL_BITS)).alias("prefix"),
                         F.coalesce("c.cut.words", F.lit(0)).alias("words")))
    # The last bucket is taken whole if that comes nearer to the budget.
    return found.select("source", "source_size", "target", "copies",
                        (F.col("prefix") + (F.col("left") * 2 > F.col("words")).cast("long")).alias("threshold"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                max_repeats: int = 2, seed: int = 7) -> DataFrame:
    """``docs`` with what the mix takes of each document.

    Adds ``size, source_size, target, copies, taken``: ``copies`` is how often
    the document appears in the mix (0 to ``max_repeats``) and ``taken`` the
    words that makes. All rows stay. Null texts have size 0; a null source is a
    source of its own; rows that repeat a ``doc_id`` are taken or left together.
    """
    bits = LEVEL_BITS * LEVELS
    size = corpus.word_count(F.col("text")).alias("size")
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 64 - bits)
    sized = corpus.saved(docs.select("source", size, place.alias("hash")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = corpus.saved(_thresholds(sized, source_targets(sources, weights, share, max_repeats)), "thresholds")
    copies = F.col("t.copies") + (place < F.col("t.threshold")).cast("long")
    added = ("size", "source_size", "target", "copies", "taken")
    kept = [F.col(f"d.{c}") for c in docs.columns if c not in added]
    return (docs.alias("d").join(plan.alias("t"), _same_source("d", "t"))
            .select(*kept, size, "t.source_size", "t.target", copies.alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents of ``data_dir``: sources weigh 3, 1, 2 in turn and give 150% of all words."""
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
