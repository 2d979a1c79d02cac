"""Finding the later uses of strings that occur more than once in a corpus.

A window is a string of fixed length, in words or bytes. Each window is
represented by its anchor, the short string in it with the smallest hash, so
equal windows have equal anchors, and consecutive windows mostly share one.
Anchors that occur once rule out most of a corpus. Pieces of text around the
same anchor are then told apart by their whole content: copies of a piece repeat
it in full, and pieces that differ are compared window by window in an index,
ordered by where they stand.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.llm import arrays, corpus

#: Differing pieces around one anchor that are indexed together. Windows of more
#: crowded anchors are compared by their hashes, which needs no common task.
MOST_PIECES = 4096
_PIECE = "key long, context long, doc_id long, at int, n int"
_CUT = "key long, doc_id long, at int, n int, piece binary"
_RANGE = "doc_id long, at int, n int"


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


class Windows(ABC):
    """How texts are divided, and how differing pieces are compared."""

    def __init__(self, size: int, anchor: int):
        self.size, self.anchor = size, anchor

    @abstractmethod
    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(codes, start, end, first)``: code and byte span of each unit, first unit of each row."""

    @abstractmethod
    def later(self, pieces: Iterator[tuple[int, int, int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
        """``(doc_id, at, n)`` of windows that an earlier piece holds.

        ``pieces`` are ``(key, doc_id, at, n, bytes)`` in the order of key, document and place.
        """

    @abstractmethod
    def join(self, data: np.ndarray, kept: np.ndarray, start: np.ndarray, end: np.ndarray,
             first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text of the units that are ``kept``, and for each byte of ``data`` whether it is in it."""

    def pieces(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(key, context, row, at, n)``: runs of ``n`` windows from unit ``at`` that share an anchor."""
        none = np.zeros(0, np.int64)
        if len(codes) < self.size:
            return none, none, none, none, none
        rolling = arrays.Rolling(codes)
        at = np.arange(len(codes) - self.anchor + 1)
        grams = rolling.window(at, at + self.anchor)
        low = (grams >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)  # equal hashes: the leftmost
        width, reach = self.size - self.anchor + 1, 1
        while 2 * reach <= width:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        if width > reach:
            low = np.minimum(low[:reach - width], low[width - reach:])
        rows = arrays.rows_of(first)[:len(low)]
        window = np.flatnonzero(np.arange(len(low)) + self.size <= first[1:][rows])
        if not len(window):
            return none, none, none, none, none
        anchor = (low[window] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(window) != 1)]))
        n = np.diff(np.append(new, len(window)))
        at, anchor = window[new], anchor[new]
        context = arrays.mix(rolling.window(at, at + n - 1 + self.size) + (anchor - at).astype(np.uint64))
        return grams[anchor].view(np.int64), context.view(np.int64), rows[at], at - first[rows[at]], n


def _anchored(docs: DataFrame, windows: Windows) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in arrays.chunks(batch.column(1)):
                codes, _, _, first = windows.units(data, offsets)
                key, context, rows_, at, n = windows.pieces(codes, first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(context), pa.array(ids[row + rows_]), pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32))],
                    names=["key", "context", "doc_id", "at", "n"])

    return docs.mapInArrow(rows, _PIECE)


def _cut(docs: DataFrame, windows: Windows) -> DataFrame:
    """The bytes of the listed ``pieces`` of each row; of a crowded one, the hash of each window."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2).fill_null([])
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
            fields = [c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten()]
            for row, data, offsets in arrays.chunks(batch.column(1)):
                mine = slice(bounds[row], bounds[row + len(offsets) - 1])
                key, at, n, crowded = (f[mine] for f in fields)
                if not len(key):
                    continue
                row_of = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds[row:row + len(offsets)]))
                codes, start, end, first = windows.units(data, offsets)
                unit = first[row_of] + at
                one, many = np.flatnonzero(~crowded), np.flatnonzero(crowded)
                text = data.tobytes()
                pieces = [text[a:b] for a, b in zip(start[unit[one]], end[unit[one] + n[one] + windows.size - 2])]
                each = np.repeat(many, n[many])
                step = np.arange(len(each)) - np.repeat(np.cumsum(n[many]) - n[many], n[many])
                hashes = arrays.Rolling(codes).window(unit[each] + step, unit[each] + step + windows.size).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([key[one], hashes])), pa.array(np.concatenate([ids[row + row_of[one]], ids[row + row_of[each]]])),
                     pa.array(np.concatenate([at[one], at[each] + step]).astype(np.int32)),
                     pa.array(np.concatenate([n[one], np.ones(len(each), int)]).astype(np.int32)),
                     pa.array(pieces + [None] * len(each), pa.binary())], names=["key", "doc_id", "at", "n", "piece"])

    return docs.mapInArrow(rows, _CUT)


def _indexed(pieces: DataFrame, windows: Windows) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = windows.later(row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        while part := [r for _, r in zip(range(50_000), found)]:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), (pa.int64(), pa.int32(), pa.int32()))], names=["doc_id", "at", "n"])

    return pieces.repartition("key").sortWithinPartitions("key", "doc_id", "at").mapInArrow(rows, _RANGE)


def later_uses(docs: DataFrame, windows: Windows) -> DataFrame:
    """``doc_id, at, n``: runs of ``n`` windows, from unit ``at``, whose strings also start earlier.

    Earlier means in a smaller ``doc_id``, or before in the same document.
    """
    anchored = _anchored(docs, windows)
    repeated = anchored.groupBy("key").agg(F.count("*").alias("uses")).where("uses > 1").select("key")
    pieces = corpus.saved(anchored.join(repeated, "key"), "pieces")
    here = F.struct("doc_id", "at")
    distinct = corpus.saved(pieces.groupBy("key", "context").agg(F.min(F.struct("doc_id", "at", "n")).alias("first"), F.count("*").alias("uses")), "distinct")
    copied = distinct.where("uses > 1").select("key", "context", F.struct("first.doc_id", "first.at").alias("first"))
    copies = pieces.join(copied, ["key", "context"]).where(here != F.col("first")).select("doc_id", "at", "n")

    rival = distinct.groupBy("key").agg(F.count("*").alias("rivals")).where("rivals > 1")
    listed = (distinct.join(rival, "key").select("first.*", "key", (F.col("rivals") > MOST_PIECES).alias("crowded"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("key", "at", "n", "crowded")).alias("pieces")))
    cut = corpus.saved(_cut(docs.join(listed, "doc_id").select("doc_id", "text", "pieces"), windows), "cut")
    single = cut.where("piece IS NULL")
    earliest = single.groupBy("key").agg(F.min(here).alias("first"), F.count("*").alias("uses")).where("uses > 1")
    crowded = single.join(earliest, "key").where(here != F.col("first")).select("doc_id", "at", "n")
    return copies.unionByName(_indexed(cut.where("piece IS NOT NULL"), windows)).unionByName(crowded)


def without(text: Column, ranges: Column, windows: Windows) -> Column:
    """``text`` without the units that the windows of ``ranges`` cover.

    A struct of ``n`` (units), ``removed``, ``spans`` (removed runs) and ``kept`` (bytes).
    """

    @F.arrow_udf("struct<n: long, removed: long, spans: long, kept: binary>")
    def cleaned(texts: pa.Array, lists: pa.Array) -> pa.Array:
        lists = lists.fill_null([])
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
        at_all, n_all = (c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten())
        counts, kept = np.zeros((3, len(texts)), np.int64), []
        for row, data, offsets in arrays.chunks(texts):
            _, start, end, first = windows.units(data, offsets)
            row_of = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds[row:row + len(offsets)]))
            mine = slice(bounds[row], bounds[row + len(offsets) - 1])
            at = np.minimum(first[row_of] + at_all[mine], first[row_of + 1])
            till = np.minimum(at + n_all[mine] + windows.size - 1, first[row_of + 1])
            depth = np.bincount(at, minlength=len(start) + 1) - np.bincount(till, minlength=len(start) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            head = gone.copy()
            head[1:] &= ~gone[:-1]
            head[first[:-1][first[:-1] < len(gone)]] = gone[first[:-1][first[:-1] < len(gone)]]
            part = counts[:, row:row + len(offsets) - 1]
            part[0] = np.diff(first)
            part[1] = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
            part[2] = np.diff(np.concatenate([[0], np.cumsum(head)])[first])
            out, inside = windows.join(data, ~gone, start, end, first)
            moved = np.concatenate([[0], np.cumsum(inside)])[offsets]
            whole = out.tobytes()
            kept += [whole[a:b] for a, b in zip(moved[:-1], moved[1:])]
        return pa.StructArray.from_arrays([*map(pa.array, counts), pa.array(kept, pa.binary())], names=["n", "removed", "spans", "kept"])

    return cleaned(text, ranges)


def remove_later_uses(docs: DataFrame, windows: Windows) -> DataFrame:
    """``doc_id, n, removed, spans, kept`` for each row of ``docs``."""
    docs = docs.select("doc_id", "text")
    ranges = (later_uses(docs.where("doc_id IS NOT NULL AND text IS NOT NULL"), windows)
              .groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("ranges")))
    return docs.join(ranges, "doc_id", "left").select("doc_id", without(F.col("text"), F.col("ranges"), windows).alias("r")).select("doc_id", "r.*")
