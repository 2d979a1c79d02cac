"""Benchmark passages that leaked into documents, edited or not.

By the q-gram lemma, a text region within e edits of a passage of m characters
shares at least m - q + 1 - q * e of its q-grams, all on diagonals at most e
apart. Documents are searched for passages' q-grams; hits are counted in
overlapping bands of diagonals, and the few regions that reach the bound are
aligned within the band.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.llm import arrays, corpus

Q = 8
#: Edits allowed per character of a passage.
EDIT_RATE = 0.08
#: Characters of benchmark text that travel to the tasks at once; more is searched in further passes.
BLOCK_CHARS = 1_000_000
_FILTER_BITS = 22
_IS_TEXT = np.zeros(256, bool)
_IS_TEXT[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_PLACE = np.uint64(0x9E3779B97F4A7C15)


#: Punctuation, spaces and symbols beyond ASCII, except those that stand for letters or digits.
_MARKS = frozenset(c for c in map(chr, [*range(128, 0xD800), *range(0xF900, 0x20000)]) if unicodedata.category(c)[0] in "PZS"
                   or unicodedata.category(c) in ("Cc", "Cf") if not any(map(str.isalnum, unicodedata.normalize("NFKC", c))))


def folded(text: str | None) -> str | None:
    """``text`` in one Unicode form and case, with spaces for punctuation beyond ASCII; ASCII is left to ``plain``."""
    if text is None or text.isascii():
        return text
    for mark in _MARKS.intersection(text):
        text = text.replace(mark, " ")
    text = unicodedata.normalize("NFKC", text).casefold()
    return unicodedata.normalize("NFKC", text)


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words with one space before and between them, and the new row offsets."""
    text = _IS_TEXT[data]
    keep = text.copy()
    keep[1:] |= text[:-1]
    moved = np.concatenate([[0], np.cumsum(keep)])[offsets]
    return np.where(text, arrays.lower(data), np.uint8(32))[keep], moved


def _grams(data: np.ndarray) -> np.ndarray:
    grams = data.astype(np.uint64)
    for width in (1, 2, 4):
        grams = grams[:-width] | (grams[width:] << np.uint64(8 * width)) if len(grams) > width else grams[:0]
    return grams


def aligned(passage: np.ndarray, region: np.ndarray, budget: int) -> int | None:
    """Fewest edits between ``passage`` and any part of ``region``, or None above ``budget``."""
    steps = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for i, char in enumerate(passage, 1):
        new = np.concatenate([[i], np.minimum(row[1:] + 1, row[:-1] + (region != char))])
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() > budget:
            return None
    return int(row.min())


_LEAKS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("edits", T.IntegerType())]))


class PassageIndex:
    """The q-grams of benchmark passages, ready to be looked up from texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.passages = [], []
        for item, text in items:
            data = np.frombuffer(folded(text).encode(), np.uint8)
            data = plain(data, np.array([0, len(data)]))[0]
            data = np.frombuffer(data.tobytes().strip(), np.uint8)
            if len(data) >= Q:
                self.ids.append(item)
                self.passages.append(data)
        self.sizes = np.array([len(p) for p in self.passages], np.int64)
        self.budgets = np.minimum(self.sizes * EDIT_RATE, (self.sizes - Q) / Q).astype(np.int64)
        self.least = self.sizes - Q + 1 - Q * self.budgets
        grams = [_grams(p) for p in self.passages]
        every = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.items = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order] if grams else order
        self.places = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else order
        self.grams, self.first = np.unique(every[order], return_index=True)
        self.first = np.append(self.first, len(every))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * _PLACE) >> np.uint64(64 - _FILTER_BITS)

    def regions(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(row, item, diagonal)`` of the bands that share enough q-grams."""
        grams = _grams(data)
        at = np.flatnonzero(self.filter[self._slot(grams)])
        found = np.searchsorted(self.grams, grams[at])
        hit = self.grams[np.minimum(found, len(self.grams) - 1)] == grams[at]
        at, found = at[hit], found[hit]
        rows = np.searchsorted(offsets, at, "right") - 1
        inside = at + Q <= offsets[rows + 1]
        at, found, rows = at[inside], found[inside], rows[inside]
        times = self.first[found + 1] - self.first[found]
        each = np.repeat(np.arange(len(at)), times)
        entry = np.arange(len(each)) - np.repeat(np.cumsum(times) - times, times) + self.first[found][each]
        item = self.items[entry]
        # Most texts share a few common q-grams with every passage: too few in all, whatever their diagonals.
        _, seen, shared = np.unique(rows[each] * len(self.sizes) + item, return_inverse=True, return_counts=True)
        enough = shared[seen] >= self.least[item]
        each, entry, item = each[enough], entry[enough], item[enough]
        diagonal = at[each] - self.places[entry] + int(self.sizes.max())
        width = self.budgets[item] + 1
        for shifted in (0, 1):  # bands of twice the width, half of them shifted by half a band
            band = (diagonal + shifted * width) // (2 * width)
            order = np.lexsort((band, item, rows[each]))
            keys = np.stack([rows[each], item, band])[:, order]
            new = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0)])) if len(order) else order
            count = np.diff(np.append(new, len(order)))
            for k in new[count >= self.least[keys[1, new]]]:
                row, i, b = keys[:, k]
                yield int(row), int(i), int(b * 2 * width[order[k]] - shifted * width[order[k]] - self.sizes.max())

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """``(row, item id, edits)`` of every passage found in ``texts``."""
        if not self.passages:
            return
        for row, data, offsets in arrays.chunks(pa.array(map(folded, texts.to_pylist()), pa.large_string())):
            data, offsets = plain(data, offsets)
            best: dict[tuple[int, int], int] = {}
            for r, i, diagonal in self.regions(data, offsets):
                if best.get((r, i)) == 0:
                    continue
                budget = int(self.budgets[i])
                low = max(int(offsets[r]), diagonal - budget)
                region = data[low:min(int(offsets[r + 1]), diagonal + int(self.sizes[i]) + 3 * budget + 2)]
                edits = 0 if self.passages[i].tobytes() in region.tobytes() else aligned(self.passages[i], region, budget)
                if edits is not None and edits <= min(budget, best.get((r, i), budget)):
                    best[r, i] = edits
            for (r, i), edits in best.items():
                yield row + r, self.ids[i], edits

    def column(self, text: Column) -> Column:
        """The passages in ``text`` as an array of ``item_id, edits``."""

        @F.arrow_udf(_LEAKS)
        def leaks(texts: pa.Array) -> pa.Array:
            rows: list[list[dict]] = [[] for _ in range(len(texts))]
            for row, item, edits in self.leaks(texts):
                rows[row].append({"item_id": item, "edits": edits})
            return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])))

        return leaks(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: the ``benchmark`` (``item_id, text``) passages that each text contains.

    Case, punctuation, white space and the way accents are encoded do not count; up to 8% of a passage's
    characters may be edited. Passages with fewer than 8 characters name
    nothing and are ignored, as are null ones. Every row stays; null and empty
    texts contain nothing. An input column named ``leaks`` is replaced.
    """
    docs = docs.drop("leaks")
    benchmark = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    blocks = int((benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS) + 1
    # Leaks depend on the text alone; equal texts look them up together.
    key = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    found = None
    for block in range(blocks):
        chosen = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        leaks = PassageIndex([tuple(r) for r in chosen.collect()]).column(F.col("text"))
        if blocks == 1:
            return docs.withColumn("leaks", F.array_sort(leaks))
        # Written before the next index is built, so that tasks hold one at a time.
        hits = corpus.saved(docs.select(key.alias("__key"), leaks.alias("leaks")).where(F.size("leaks") > 0).distinct(), "leaks")
        found = hits if found is None else found.unionByName(hits)
    found = found.groupBy("__key").agg(F.array_sort(F.flatten(F.collect_list("leaks"))).alias("leaks"))
    return (docs.withColumn("__key", key).join(found, "__key", "left")
            .select(*docs.columns, F.coalesce("leaks", F.array().cast(_LEAKS)).alias("leaks")))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, item_id, edits`` for each benchmark passage in a document of ``data_dir``."""
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, corpus.read(spark, data_dir, "benchmark")).select("doc_id", F.inline("leaks"))
