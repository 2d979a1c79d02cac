"""Long repeated byte strings, found with a run-length index.

Sorting the suffixes of a text brings equal strings together, and in texts
full of copies the characters before them form few long runs: the
Burrows-Wheeler transform. The index keeps those runs and the place where each
one begins, which is where its string was used first.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import arrays, corpus
from engagekit.llm.repeats import Windows, _runs, remove_later_uses

#: Bytes in a repeated string, and in the anchor that represents it.
STRING_BYTES = 100
ANCHOR_BYTES = 20
#: Bytes of text that one index holds at least, unless there is less.
INDEX_BYTES = 1 << 20


class RunLengthIndex:
    """Run-compressed Burrows-Wheeler transform of the strings of ``depth`` bytes at ``places`` of ``data``."""

    def __init__(self, data: np.ndarray, places: np.ndarray, depth: int):
        bits = np.uint64(int(len(data)).bit_length())
        reach = min(depth, (64 - int(bits)) // 8)
        key = np.zeros(len(data), np.uint64)
        for k in range(reach):
            key[:len(data) - k] |= data[k:].astype(np.uint64) << np.uint64(8 * (reach - 1 - k))
        rank = self._ranks(key, bits)
        while reach < depth:
            step = min(reach, depth - reach)
            after = np.zeros(len(rank), np.uint64)
            after[:len(rank) - step] = rank[step:]
            rank, reach = self._ranks((rank << bits) | after, bits), reach + step
        self.rank = rank.astype(np.int64)
        order = places[np.argsort(self.rank[places], kind="stable")]
        before = data[order - 1]
        new = np.ones(len(order), bool)
        new[1:] = (before[1:] != before[:-1]) | (self.rank[order[1:]] != self.rank[order[:-1]])
        heads = np.flatnonzero(new)
        self.characters, self.starts, self.sampled = before[heads], heads, order[heads]
        self.first_run = np.searchsorted(self.rank[self.sampled], np.arange(self.rank.max(initial=-1) + 1))

    @staticmethod
    def _ranks(keys: np.ndarray, bits: np.uint64) -> np.ndarray:
        """Order of each key among the distinct keys; key and place are sorted as one number where they fit."""
        if 3 * int(bits) > 64:
            return np.unique(keys, return_inverse=True)[1].astype(np.uint64)
        both = np.sort((keys << bits) | np.arange(len(keys), dtype=np.uint64))
        keys, place = both >> bits, both & ((np.uint64(1) << bits) - np.uint64(1))
        ranks = np.zeros(len(keys), np.uint64)
        ranks[place[1:]] = np.cumsum(keys[1:] != keys[:-1])
        return ranks

    def first_use(self, places: np.ndarray) -> np.ndarray:
        """Where the string of ``depth`` bytes at each of ``places`` begins for the first time."""
        return self.sampled[self.first_run[self.rank[places]]]


class ByteWindows(Windows):
    def units(self, data, offsets):
        at = np.arange(len(data))
        return arrays.byte_codes(data), at, at + 1, offsets

    def later(self, pieces):
        held, size, key = [], 0, None
        for piece in pieces:
            if size >= INDEX_BYTES and piece[0] != key:
                yield from self._compared(held)
                held, size = [], 0
            key = piece[0]
            held.append(piece)
            size += len(piece[4])
        if held:
            yield from self._compared(held)

    def _compared(self, pieces):
        _, doc_id, at, n, texts = zip(*pieces)
        starts = np.cumsum([0, *map(len, texts)])[:-1]
        each = np.repeat(np.arange(len(n)), n)
        step = np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
        places = starts[each] + step
        index = RunLengthIndex(np.frombuffer(b"".join(texts), np.uint8), places, self.size)
        again = index.first_use(places) < places
        bounds = np.concatenate([np.cumsum(n) - n, [len(each)]])
        for begin, end in zip(*_runs(again)):
            while begin < end:  # a run may reach over several pieces
                piece = each[begin]
                stop = min(end, bounds[piece + 1])
                yield doc_id[piece], at[piece] + int(step[begin]), int(stop - begin)
                begin = stop

    def join(self, data, kept, start, end, first):
        return data[kept], kept


def remove_repeated_strings(docs: DataFrame, size: int = STRING_BYTES) -> DataFrame:
    """Each text, as UTF-8, without the strings of ``size`` bytes that also start earlier in the corpus.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` for each row of
    ``docs``: ``n_spans`` counts the removed runs and ``kept`` holds the other
    bytes, which need not be valid text where a character was cut. Strings lie
    within one document and are judged on the texts as given. Null texts are
    empty. Rows without a ``doc_id`` stay whole; rows that repeat a ``doc_id``
    and a text count as one document.
    """
    cleaned = remove_later_uses(docs, ByteWindows(size, min(ANCHOR_BYTES, size)))
    return cleaned.select("doc_id", F.col("n").alias("n_bytes"), F.col("removed").alias("n_removed"), F.col("spans").alias("n_spans"), "kept")


def document_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of ``data_dir`` without repeated strings of 100 bytes, the kept bytes as a digest."""
    cleaned = remove_repeated_strings(corpus.read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
