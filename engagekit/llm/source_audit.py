"""How the sources of a language differ in their words.

Term counts come from an index built in one pass: every task counts the terms of
its documents in memory, and whenever the block is full writes it out as a run
sorted by term. Runs are dealt out by hash of the term, and each shard merges its
sorted runs into the frequencies of whole terms. Two sources are then compared as
if they shared no term, from how often each frequency occurs, and a stream over
the terms that they do share corrects this.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.llm import arrays, corpus

#: Terms counted in memory before a run is written.
BLOCK_TERMS = 400_000
#: Shared terms of pairs held before they are added up.
BLOCK_PAIRS = 1 << 20
#: Shares of a term are whole numbers of this part of a source.
WHOLE = 1_000_000_000
# Letters and bytes beyond ASCII make terms; everything else stands between them.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_RUN = "lang string, source string, term string, uses long, docs long"


def _run(block: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    """The counts of a block, sorted by term."""
    parts = []
    for (lang, source), (uses, docs) in block.items():
        terms = list(uses)
        parts.append(pa.table({"lang": pa.repeat(lang, len(terms)), "source": pa.repeat(source, len(terms)), "term": pa.array(terms, pa.string()),
                               "uses": pa.array(list(uses.values()), pa.int64()), "docs": pa.array([docs[t] for t in terms], pa.int64())}))
    if parts:
        yield from pa.concat_tables(parts).sort_by([("lang", "ascending"), ("term", "ascending")]).to_batches(10_000)


def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses and documents of every term per source, for as many documents at a time as fit in memory."""
    block: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
    held = 0
    for batch in batches:
        langs, sources = batch["lang"].to_pylist(), batch["source"].to_pylist()
        for row, data, offsets in arrays.chunks(batch["text"]):
            text = data.tobytes().translate(_TERM_BYTES)
            for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:]), row):
                terms = text[start:end].split()
                uses, docs = block[langs[i], sources[i]]
                held -= len(uses)
                uses.update(terms)
                docs.update(set(terms))
                held += len(uses)
                if held > BLOCK_TERMS:
                    yield from _run(block)
                    block.clear()
                    held = 0
    yield from _run(block)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Rows of a sorted table that differ from the one before in ``keys``."""
    new = np.arange(len(table)) == 0
    for name in keys:
        column = table[name].combine_chunks()
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def _whole_terms(batches: Iterator[pa.RecordBatch], sums: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``lang, term, source``, equal ones added up, in tables that cut no term, with the first row of each term."""
    keys, left = ["lang", "term", "source"], []
    for batch in batches:
        table = pa.concat_tables([*left, pa.Table.from_batches([batch]).select([*keys, *sums])])
        if not len(table):
            continue
        starts = _starts(table, keys)
        table = pa.table({name: table[name].take(starts) if name in keys else np.add.reduceat(table[name].to_numpy(), starts) for name in table.column_names})
        first = _starts(table, keys[:2])
        if len(first) > 1:
            yield table.slice(0, first[-1]), first[:-1]
        left = [table.slice(first[-1])]
    if left:
        yield left[0], np.array([0])


def _frequencies(min_docs: int):
    """Merges the sorted runs of a shard; terms in fewer than ``min_docs`` documents of a language go."""

    def merge(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in _whole_terms(runs, ["uses", "docs"]):
            rows = np.diff(first, append=len(table))
            kept = np.repeat(np.add.reduceat(table["docs"].to_numpy(), first) >= min_docs, rows)
            is_first = np.zeros(len(table), np.int64)
            is_first[first] = 1
            in_lang = np.repeat(np.add.reduceat(table["uses"].to_numpy(), first), rows)
            table = table.drop_columns("docs").append_column("lang_uses", pa.array(in_lang)).append_column("terms", pa.array(is_first))
            yield from table.filter(pa.array(kept)).combine_chunks().to_batches()

    return merge


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _added_up(keys: list[np.ndarray], values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(key), np.int64)
    np.add.at(total, place, np.concatenate(values))
    return key, total


def shared_term_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What terms that two sources share add to a distance that was taken as if they shared none.

    Rows are sorted by ``lang, term, source``; ``p`` is the term's share of the source and
    ``absent`` the share of a term that the source lacks.
    """
    for table, first in _whole_terms(batches, ["p", "absent"]):
        rows = np.diff(first, append=len(table))
        p, absent = table["p"].to_numpy(), table["absent"].to_numpy()
        term = np.repeat(np.arange(len(rows)), rows)
        groups = table.select(["lang", "source"]).group_by(["lang", "source"], use_threads=False).aggregate([])
        place = {pair: i for i, pair in enumerate(zip(groups["lang"].to_pylist(), groups["source"].to_pylist()))}
        group = np.array([place[pair] for pair in zip(table["lang"].to_pylist(), table["source"].to_pylist())])
        keys, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for apart in range(1, int(rows.max())):
            one = np.flatnonzero(term[apart:] == term[:-apart])
            for a, b in ((one, one + apart), (one + apart, one)):
                keys.append(group[a] * len(place) + group[b])
                values.append(_distance(p[a], p[b]) - _distance(p[a], absent[b]) - _distance(absent[a], p[b]) + _distance(absent[a], absent[b]))
            if sum(map(len, keys)) > BLOCK_PAIRS:
                keys, values = map(lambda x: [x], _added_up(keys, values))
        key, total = _added_up(keys, values)
        one, other = groups.take(key // len(place)), groups.take(key % len(place))
        yield from pa.table({"lang": one["lang"], "source": one["source"], "other": other["source"], "value": total}).combine_chunks().to_batches()


def _share(uses: Column, total: Column) -> Column:
    """Share of a term with ``uses``, one more than counted, of ``total``; exact for counts of any size."""
    return 1 + F.call_function("div", (uses + 1).cast("decimal(19,0)") * F.lit(WHOLE).cast("decimal(10,0)"), F.greatest(total, F.lit(1)).cast("decimal(19,0)"))


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def audit_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """For each language and source of ``docs``: how far it is from every other source, and its most telling terms.

    Terms are runs of letters and of characters beyond ASCII, A-Z in lower case,
    that at least ``min_docs`` documents of the language hold. A term's share p of a
    source is smoothed by one use per term; two shares differ by (p - q)^2 / q. Rows
    of part ``pair`` give the sum of this over all terms against each other source of
    the language. Rows of part ``term`` give the ``top_terms`` terms that are more
    frequent in the source than in its whole language. Ranks start at 1 with the
    largest value; ties go by item.

    Null texts, languages and sources are read as empty. Every row is a document,
    also those that repeat a ``doc_id``. Other columns play no part.
    """
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    runs = docs.mapInArrow(sorted_runs, _RUN)
    counts = corpus.saved(runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
                          .mapInArrow(_frequencies(min_docs), "lang string, term string, source string, uses long, lang_uses long, terms long"), "counts")

    whole_lang = Window.partitionBy("lang")
    found = counts.groupBy("lang", "source").agg(F.sum("uses").alias("uses"), F.count("*").alias("present"), F.sum("terms").alias("terms"))
    sizes = docs.select("lang", "source").distinct().join(found, ["lang", "source"], "left").na.fill(0)
    terms = F.sum("terms").over(whole_lang)
    sizes = corpus.saved(sizes.select("lang", "source", (terms - F.col("present")).alias("missing"), (F.col("uses") + terms).alias("total"),
                                      (F.sum("uses").over(whole_lang) + terms).alias("lang_total"))
                         .withColumn("absent", _share(F.lit(0), F.col("total"))), "sizes")

    shares = counts.join(sizes, ["lang", "source"]).select("lang", "term", "source", "absent", _share(F.col("uses"), F.col("total")).alias("p"),
                                                           _share(F.col("lang_uses"), F.col("lang_total")).alias("q"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    telling = (shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _apart(F.col("p"), F.col("q")).alias("value"))
               .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms))

    # As if no term were in both: each source's shares against what the other gives to terms that it lacks.
    levels = (shares.groupBy("lang", "source", "absent", "p").agg(F.count("*").alias("n"))
              .unionByName(sizes.select("lang", "source", "absent", F.col("absent").alias("p"), F.col("missing").alias("n"))))
    others = sizes.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    against = levels.join(others, "lang").where(F.col("source") != F.col("other"))
    forth = F.sum(F.col("n") * _apart(F.col("p"), F.col("other_absent")))
    back = F.sum(F.col("n") * (_apart(F.col("other_absent"), F.col("p")) - _apart(F.col("other_absent"), F.col("absent"))))
    against = against.groupBy("lang", "source", "other").agg(forth.alias("forth"), back.alias("back"))
    both = F.explode(F.array(F.struct("source", "other", F.col("forth").alias("value")),
                             F.struct(F.col("other").alias("source"), F.col("source").alias("other"), F.col("back").alias("value"))))
    shared = (shares.select("lang", "term", "source", "p", "absent").repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
              .mapInArrow(shared_term_corrections, "lang string, source string, other string, value long"))
    pairs = (against.select("lang", both.alias("pair")).select("lang", "pair.*").unionByName(shared)
             .groupBy("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item")).agg(F.sum("value").alias("value"))
             .withColumn("rank", F.row_number().over(ranked)))
    return pairs.unionByName(telling)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of all documents of ``data_dir``, language by language."""
    return audit_sources(corpus.read(spark, data_dir, "documents"))
