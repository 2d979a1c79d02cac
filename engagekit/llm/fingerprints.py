"""Document fingerprints from closed syncmers, in Spark expressions only.

Of all runs of K words, those are anchors whose smallest inner run (by hash)
stands first or last in them. Whether a run is an anchor depends on its own
words alone, so an edit changes the anchors around it and no others. A
fingerprint lists each anchor's hash with the block of the text it stands in;
two texts are alike as far as they have the same anchors in about the same
places.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.llm import corpus

#: Words in an anchor and in its inner runs; 2 of 4 runs become anchors.
ANCHOR_WORDS = 5
INNER_WORDS = 2
#: Words in a block; an anchor may move by up to a block.
BLOCK_WORDS = 64
_PLACE_BITS = 24


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, not for every element ``use`` goes through."""
    return F.transform(F.array(value), use)[0]


def _entry(run: Column, block: Column) -> Column:
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(run), _PLACE_BITS), _PLACE_BITS).bitwiseOR(block.cast("long"))


def fingerprint(text: Column) -> Column:
    """The anchors of ``text``, each a hash and a block number in one long.

    In a text too short to have an anchor, each word is one; null and empty
    texts have none.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    inner = ANCHOR_WORDS - INNER_WORDS

    def chosen(word: Column, runs: Column) -> Column:
        edge = lambda i: F.least(F.get(runs, i), F.get(runs, i + inner))
        starts = F.filter(F.sequence(F.lit(0), F.size(word) - ANCHOR_WORDS),
                          lambda i: edge(i) <= F.array_min(F.slice(runs, i + 2, inner - 1)))
        return F.transform(starts, lambda i: _entry(F.slice(word, i + 1, ANCHOR_WORDS), F.floor(i / BLOCK_WORDS)))

    def anchors(word: Column) -> Column:
        runs = F.zip_with(word, F.slice(word, 2, F.greatest(F.size(word), F.lit(1))), lambda a, b: F.xxhash64(a, b))
        found = F.when(F.size(word) >= ANCHOR_WORDS, _bind(runs, lambda r: F.array_distinct(chosen(word, r))))
        each = F.array_distinct(F.transform(word, lambda w: _entry(w, F.lit(0))))
        return _bind(found, lambda f: F.when(F.size(f) > 0, f).otherwise(each))

    return _bind(F.transform(words, lambda w: F.xxhash64(w)), anchors)


def likeness(left: Column, right: Column) -> Column:
    """Share of anchors, 0 to 1, that both fingerprints have in the same or the next block; 1 if both are empty."""
    near = lambda f: F.concat(f, F.transform(f, lambda e: e + 1), F.transform(f, lambda e: e - 1))
    common = F.size(F.array_intersect(left, near(right))) + F.size(F.array_intersect(right, near(left)))
    every = F.size(left) + F.size(right)
    return F.when(every == 0, 1.0).otherwise(common / every)


def as_text(anchors: Column) -> Column:
    return F.array_join(F.transform(anchors, lambda e: F.hex(e)), " ")


def followers(docs: DataFrame) -> DataFrame:
    """``doc_id, next_id``: the next larger ``doc_id``, after the last one the first.

    Ids are sorted in ranges; only the first id of each range is compared with
    other ranges.
    """
    ranges = corpus.saved(docs.where("doc_id IS NOT NULL").select("doc_id").distinct().repartitionByRange("doc_id")
                          .select("doc_id", F.spark_partition_id().alias("part")), "order")
    heads = ranges.groupBy("part").agg(F.min("doc_id").alias("head"))
    heads = heads.select("part", F.coalesce(F.lead("head").over(Window.orderBy("part")),
                                            F.min("head").over(Window.partitionBy())).alias("after"))
    following = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return (ranges.withColumn("following", following).join(heads, "part")
            .select("doc_id", F.coalesce("following", "after").alias("next_id")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each row of ``docs`` and of an edited copy.

    In the copy the last half of the characters gives way to as many from the
    start of the next document. Returns ``doc_id, n_chars, edited, anchors,
    edited_anchors, next_anchors``. Null texts are empty. Rows without a
    ``doc_id`` have no next document; of rows that repeat one, the smallest
    text lends.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Both joins below take the same rows by the same key, so Spark deals the texts out once.
    named = docs.where("doc_id IS NOT NULL")
    order = followers(docs).join(named.groupBy("doc_id").agg(F.max(F.length("text")).alias("n")), "doc_id")
    takers = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("taker"), F.floor(F.col("n") / 2).cast("int").alias("half"))
    lent = (named.join(takers, "doc_id").select(F.col("taker").alias("doc_id"), F.struct(
        F.substring("text", F.lit(1), F.col("half")).alias("start"), fingerprint(F.col("text")).alias("anchors")).alias("lent"))
        .groupBy("doc_id").agg(F.min("lent").alias("lent")))
    paired = named.join(lent, "doc_id").unionByName(docs.where("doc_id IS NULL"), allowMissingColumns=True)
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring(F.coalesce("lent.start", F.lit("")), F.lit(1), half))
    return (paired.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), fingerprint(F.col("text")).alias("anchors"),
                          F.coalesce("lent.anchors", F.array().cast("array<long>")).alias("next_anchors"))
            .withColumn("edited_anchors", fingerprint(F.col("edited"))))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents of ``data_dir``, and how like they are to an edited copy and the next document."""
    compared = compare_with_edits(corpus.read(spark, data_dir, "documents"))
    return compared.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                           as_text(F.col("anchors")).alias("fingerprint"), as_text(F.col("edited_anchors")).alias("edited_fingerprint"),
                           likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
                           likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"))
