"""Repeated passages of words, matched in suffix automata.

Texts around one anchor meet in one task, where a suffix automaton of those
read so far is the reference for the next: following its links gives, for every
word, the longest passage ending there that was seen before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import arrays, corpus
from engagekit.llm.repeats import Windows, remove_later_uses

#: Words in a passage, and in the anchor that represents it.
PASSAGE_WORDS = 20
ANCHOR_WORDS = 5


class SuffixAutomaton:
    """All substrings of the sequences added to it."""

    def __init__(self) -> None:
        self.steps: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, steps: dict, link: int, length: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, symbol: bytes) -> int:
        """The state for ``state`` extended by ``symbol`` alone, split off if it also stands for longer strings."""
        target = self.steps[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.steps[target]), self.link[target], self.length[state] + 1)
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(symbol) == target:
            self.steps[state][symbol] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: list[bytes]) -> None:
        last = 0
        for symbol in sequence:
            if symbol in self.steps[last]:
                last = self._split(last, symbol)
                continue
            new = self._state({}, 0, self.length[last] + 1)
            state = last
            while state >= 0 and symbol not in self.steps[state]:
                self.steps[state][symbol] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, symbol)
            last = new

    def matches(self, sequence: list[bytes]) -> Iterator[int]:
        """For each symbol, the length of the longest known string that ends there."""
        state = length = 0
        for symbol in sequence:
            while state and symbol not in self.steps[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.steps[state]:
                state = self.steps[state][symbol]
                length += 1
            yield length


class WordWindows(Windows):
    def units(self, data, offsets):
        start, end, first = arrays.word_spans(data, offsets)
        return arrays.Rolling(arrays.byte_codes(data)).window(start, end), start, end, first

    def later(self, pieces):
        key = reference = None
        for group, doc_id, at, n, piece in pieces:
            words = piece.split()
            if group != key:
                key, reference = group, SuffixAutomaton()
            else:
                run = 0
                for end, length in enumerate([*reference.matches(words), 0], 1):
                    if length >= self.size:
                        run += 1
                    elif run:
                        yield doc_id, at + end - self.size - run, run
                        run = 0
            reference.add(words)

    def join(self, data, kept, start, end, first):
        """Words with one space between them: the byte after a word makes room for it."""
        words, rows = np.flatnonzero(kept), arrays.rows_of(first)[kept]
        stop = end[words]
        more = np.append(rows[1:] == rows[:-1], False)[:len(words)]
        data = data.copy()
        data[stop[more]] = 32
        depth = np.bincount(start[words], minlength=len(data) + 1) - np.bincount(stop + more, minlength=len(data) + 1)
        inside = np.cumsum(depth)[:-1] > 0
        return data[inside], inside


def remove_repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Each text without the passages of ``words`` words that also start earlier in the corpus.

    Returns ``doc_id, n_words, n_removed, kept`` for each row of ``docs``: the
    kept words joined by one space. Every word that such a passage covers goes;
    passages are judged on the texts as given. Null and empty texts have no
    words. Rows without a ``doc_id`` stay whole; rows that repeat a ``doc_id``
    and a text count as one document.
    """
    cleaned = remove_later_uses(docs, WordWindows(words, min(ANCHOR_WORDS, words)))
    return cleaned.select("doc_id", F.col("n").alias("n_words"), F.col("removed").alias("n_removed"), F.col("kept").cast("string").alias("kept"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of ``data_dir`` without repeated passages of 20 words, the kept words as a digest."""
    cleaned = remove_repeated_passages(corpus.read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
