"""Near-duplicate documents by min-max hashing.

Each permutation of the shingle hashes gives two values, its smallest and its
largest, so a signature costs half the evaluations. Documents that agree on a
band of values become candidates and are confirmed on their full shingle sets.
Where many documents agree on a band, those left apart are joined on their
rarest shingles, which finds every partner that is alike enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.llm import arrays, corpus
from engagekit.llm.components import components

#: 24 bands of two permutations, four values each: two sets that share 80% are missed with odds of 1 to 100,000.
BANDS = 24
PER_BAND = 2
#: Members of a bucket up to which all of them are compared.
SMALL_BUCKET = 16
#: Shingles are ranked by how often their slot, one of 2 to this power, occurs.
RANK_BITS = 20
#: Set sizes in classes 2% apart: the nearer two sizes are known, the fewer shingles need comparing.
_SIZES = np.unique(np.ceil(1.02 ** np.arange(1200)).astype(np.int64))
#: Parts over which the exact copies of one text are spread.
COPY_PARTS = 256
_MULTIPLIERS = np.random.default_rng(5).integers(0, 1 << 63, BANDS * PER_BAND, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, hashes, first)``: the distinct shingles of each row in ascending order."""
    for row, data, offsets in arrays.chunks(texts):
        data = arrays.lower(data)
        start, end, first = arrays.word_spans(data, offsets)
        rolling = arrays.Rolling(arrays.Rolling(arrays.byte_codes(data)).window(start, end))
        rows = arrays.rows_of(first)
        at = np.arange(len(start))
        last = first[1:][rows]
        whole = (at + words <= last) | (at == first[:-1][rows])
        at, rows, last = at[whole], rows[whole], last[whole]
        hashes = rolling.window(at, np.minimum(at + words, last))
        edges = np.searchsorted(rows, np.arange(len(offsets)))
        for a, b in zip(edges[:-1], edges[1:]):
            hashes[a:b].sort()
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        yield row, hashes[new], np.searchsorted(rows[new], np.arange(len(offsets)))


def _signatures(words: int):
    kind = pa.struct([("n", pa.int64()), ("print", pa.list_(pa.int64())), ("bands", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n: long, print: array<long>, bands: array<long>>")
    def signed(texts: pa.Array) -> pa.Array:
        n = np.zeros(len(texts), np.int64)
        prints = np.zeros((len(texts), 2), np.uint64)
        bands = np.zeros((len(texts), BANDS), np.uint64)
        for row, hashes, first in shingle_sets(texts, words):
            size = np.diff(first)
            n[row:row + len(size)] = size
            full = np.flatnonzero(size)
            if not len(full):
                continue
            at = first[full]
            prints[row + full, 0] = np.add.reduceat(hashes, at)
            prints[row + full, 1] = np.add.reduceat(arrays.mix(hashes), at)
            for k, multiplier in enumerate(_MULTIPLIERS):
                permuted = hashes * multiplier
                pair = arrays.mix(np.minimum.reduceat(permuted, at)) + np.maximum.reduceat(permuted, at)
                bands[row + full, k // PER_BAND] = arrays.mix(bands[row + full, k // PER_BAND] + pair)
        columns = [pa.array(n), pa.array(list(prints.view(np.int64)), pa.list_(pa.int64())), pa.array(list(bands.view(np.int64)), pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, fields=list(kind))

    return signed


def _each_set(texts: pa.Array, words: int) -> list[np.ndarray]:
    return [hashes[a:b] for _, hashes, first in shingle_sets(texts, words) for a, b in zip(first[:-1], first[1:])]


def _sets(words: int):
    @F.arrow_udf("binary")
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([hashes.tobytes() for hashes in _each_set(texts, words)], pa.binary())

    return sets


def _alike(words: int, percent: int):
    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(_each_set(left, words), _each_set(right, words)):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            found.append(shared * 100 >= (len(a) + len(b) - shared) * percent)
        return pa.array(found, pa.bool_())

    return alike


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) whose full sets are alike enough.

    Texts travel, not sets: they compress to half the size, and only those that are
    in a pair are needed.
    """
    pairs = corpus.saved(pairs, "pairs")
    for name, text in (("a", "left"), ("b", "right")):
        needed = docs.select(F.col("doc_id").alias(name), F.col("text").alias(text)).join(pairs.select(name).distinct(), name, "left_semi")
        pairs = pairs.join(needed, name)
    return pairs.where(_alike(words, percent)("left", "right")).select("a", "b")


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - RANK_BITS)).astype(np.int64)


def _frequencies(sets: DataFrame) -> np.ndarray:
    """How many shingles of all ``sets`` fall into each slot."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(1 << RANK_BITS, np.int64)
        for batch in batches:
            hashes = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
            times += np.bincount(_slots(hashes), minlength=len(times))
        slots = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(times[slots])], ["slot", "times"])

    found = sets.select("set").mapInArrow(count, "slot long, times long").groupBy("slot").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(1 << RANK_BITS, np.int64)
    times[found["slot"].to_numpy()] = found["times"].to_numpy()
    return times


def rarest(hashes: np.ndarray, times: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(shingle, size class, place)``: the rarest shingles of a set, as many as a partner of each size class calls for.

    Two sets of n and m shingles are alike enough if they share s = percent *
    (n + m) / (100 + percent). Ranked alike, their first common shingle then has
    at least s - 1 others after it in both sets.
    """
    n = len(hashes)
    low, high = -(-n * percent // 100), n * 100 // percent
    classes = np.arange(np.searchsorted(_SIZES, low, "right") - 1, np.searchsorted(_SIZES, high, "right"))
    needed = -(-percent * (n + np.maximum(_SIZES[classes], low)) // (100 + percent))
    lengths = np.maximum(n - needed + 1, 0)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ranked = hashes[np.lexsort((hashes, times[_slots(hashes)]))]
    return ranked[place], np.repeat(classes, lengths), place


def _rarest(times: np.ndarray, percent: int):
    kind = pa.struct([("shingle", pa.int64()), ("own", pa.int32()), ("other", pa.int32()), ("place", pa.int32())])

    @F.arrow_udf("array<struct<shingle: long, own: int, other: int, place: int>>")
    def prefixes(sets: pa.Array) -> pa.Array:
        parts, ends = [], [0]
        for value in sets:
            hashes = np.frombuffer(value.as_py(), np.uint64)
            shingle, other, place = rarest(hashes, times, percent)
            own = np.full(len(place), np.searchsorted(_SIZES, len(hashes), "right") - 1)
            parts.append((shingle.view(np.int64), own, other, place))
            ends.append(ends[-1] + len(place))
        columns = [pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*parts), kind)] if parts else [pa.array([], f.type) for f in kind]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(kind)))

    return prefixes


def _fits(left: str, right: str, percent: int):
    """Sets whose sizes alone rule out the similarity are no candidates."""
    return F.least(left, right) * 100 >= F.greatest(left, right) * percent


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("doc", "b").alias("a"), F.least("doc", "b").alias("b")).distinct()


def _split(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``members`` of buckets that hold several ``groups``, with their ``component`` and whether they are a ``stray``.

    Strays are outside the group of their bucket's commonest version.
    """
    named = members.join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    split = (named.groupBy("band", "value").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                F.max(F.struct("agreed", "doc", "component")).alias("centre"))
             .where("low != high").select("band", "value", F.col("centre.component").alias("main")))
    return named.join(split, ["band", "value"]).withColumn("stray", F.col("component") != F.col("main")).drop("main")


def _first_partners(members: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket that are in different ``groups`` so far.

    In a small bucket strays meet every member. A larger one holds many versions of
    one text; there, strays meet the commonest version among themselves. That joins
    most of them to their group at the cost of a row for each;
    ``_other_partners`` finds the rest.
    """
    apart = corpus.saved(_split(members, groups), "apart")
    fields = F.struct("agreed", "doc", "n", "component").alias("other")
    small, strays = apart.where(F.col("size") <= SMALL_BUCKET), apart.where("stray")
    centres = strays.where(F.col("size") > SMALL_BUCKET).groupBy("band", "value").agg(F.max(fields).alias("other"))
    others = small.select("band", "value", fields).unionByName(centres)
    pairs = strays.select("band", "value", "doc", "n", "component").join(others, ["band", "value"])
    return _ordered(pairs.where((F.col("component") != F.col("other.component")) & _fits("n", "other.n", percent))
                    .select("doc", F.col("other.doc").alias("b")))


def _other_partners(members: DataFrame, groups: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """All pairs of a stray of a large bucket and a member of another of the ``groups`` that may be alike enough."""
    apart = (_split(members.where(F.col("size") > SMALL_BUCKET), groups)
             .groupBy("doc", "n", "component").agg(F.max("stray").alias("stray")))
    texts = docs.select(F.col("doc_id").alias("doc"), "text")
    apart = corpus.saved(apart.join(texts, "doc").withColumn("set", _sets(words)("text")).drop("text"), "strays")
    rare = apart.withColumn("rare", F.explode(_rarest(_frequencies(apart), percent)("set"))).select("doc", "n", "component", "stray", "rare.*")
    rare = corpus.saved(rare, "rare")
    left = rare.where("stray").drop("stray")
    right = rare.select("shingle", F.col("own").alias("other"), F.col("other").alias("own"), F.col("doc").alias("b"), F.col("n").alias("m"),
                        F.col("component").alias("group"), F.col("place").alias("at"))
    after = F.least(F.col("n") - F.col("place"), F.col("m") - F.col("at"))
    return _ordered(left.join(right, ["shingle", "own", "other"])
                    .where((F.col("component") != F.col("group")) & (after * (100 + percent) >= (F.col("n") + F.col("m")) * percent)))


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar sets of word shingles.

    Two documents are linked if they share at least ``percent`` per cent of
    their distinct shingles of ``words`` lower-cased words. Returns ``doc_id,
    n_shingles, component_id, kept`` for each row: the smallest ``doc_id``
    reachable over links, and whether it is the row's own. A text with fewer
    words is one shingle; null and empty texts have none and stay alone. So does
    a row without a ``doc_id``: it has no ``component_id`` and is ``kept``. Rows
    that repeat a ``doc_id`` are one document: what is like any of them is linked to
    all.
    """
    sign = _signatures(words)("text")
    signed = corpus.saved(docs.select("doc_id", sign.alias("s")).select("doc_id", "s.*"), "signatures")
    classes = signed.where("n > 0 AND doc_id IS NOT NULL").groupBy("n", "print").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    members = classes.select("n", F.col("first.doc_id").alias("doc"), F.posexplode("first.bands").alias("band", "value"))
    shared = members.groupBy("band", "value").agg(F.count("*").alias("size")).where("size > 1")
    members = corpus.saved(members.join(shared, ["band", "value"]), "buckets")

    # The text that the others were copied from agrees with most of them: each bucket is compared with that one.
    members = corpus.saved(members.join(members.groupBy("doc").agg(F.sum("size").alias("agreed")), "doc"), "members")
    centres = (members.groupBy("band", "value").agg(F.max(F.struct("agreed", "doc", "n")).alias("centre"))
               .select("band", "value", F.col("centre.doc").alias("b"), F.col("centre.n").alias("m")))
    pairs = members.join(centres, ["band", "value"]).where((F.col("doc") != F.col("b")) & _fits("n", "m", percent))
    links = corpus.saved(_confirmed(_ordered(pairs), docs, words, percent), "links")
    groups = components(links)
    links = links.unionByName(_confirmed(_first_partners(members, groups, percent), docs, words, percent))
    groups = corpus.saved(components(links), "groups")
    links = _confirmed(_other_partners(members, groups, docs, words, percent), docs, words, percent)
    groups = corpus.saved(components(links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))), "groups")

    first = classes.select("n", "print", F.col("first.doc_id").alias("node"))
    named = first.join(groups, "node", "left").select("n", "print", F.coalesce("component", "node").alias("component"))
    # Copies of one text may be a large part of all rows: they look their group up in parts.
    signed = signed.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)))
    parts = signed.select("n", "print", "part").distinct().join(named, ["n", "print"])
    return (signed.join(parts, ["n", "print", "part"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents of ``data_dir`` by shingles of two words."""
    return group_near_duplicates(corpus.read(spark, data_dir, "documents"), words=2)
