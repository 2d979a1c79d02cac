"""Fill-in-the-middle training texts.

Each document is cut at two random unit ends into prefix, middle and suffix,
and the parts are put in another order with marks between them, so that a
left-to-right model learns to fill gaps. Cutting looks at eight bytes at a time:
a column of texts is viewed as 64-bit words, the bytes that end a unit are marked
by arithmetic on whole words, and the cut is the word in which the running count
of marks reaches the wanted number, then the byte in that word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.llm import arrays, corpus

#: Marks written before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_ANY_MARK = "<[PSM]>"

_EACH = np.uint64(0x0101010101010101)
_TOP = np.uint64(0x8080808080808080)
_REST = ~_TOP
_NEWLINES = _EACH * np.uint64(ord("\n"))


def as_words(data: np.ndarray) -> np.ndarray:
    """Bytes as little-endian 64-bit words, filled up with zeros; the end of ``data`` always lies in a word."""
    padded = np.zeros(len(data) // 8 * 8 + 8, np.uint8)
    padded[:len(data)] = data
    return padded.view("<u8")


def line_ends(words: np.ndarray) -> np.ndarray:
    """The top bit of every byte that is a newline."""
    other = words ^ _NEWLINES
    return ~(((other & _REST) + _REST) | other | _REST)


def character_starts(words: np.ndarray) -> np.ndarray:
    """The top bit of every byte that starts a UTF-8 character."""
    return _TOP & ~(words & ~(words << np.uint64(1)))


class Marks:
    """Counting and finding marked bytes, many at a time."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def count(self, place: np.ndarray) -> np.ndarray:
        """Marked bytes before each ``place``."""
        below = (np.uint64(1) << (place % 8 * 8).astype(np.uint64)) - np.uint64(1)
        return self.before[place // 8] + np.bitwise_count(self.marks[place // 8] & below)

    def find(self, nth: np.ndarray) -> np.ndarray:
        """Place of each ``nth`` marked byte, the first being 0."""
        word = np.searchsorted(self.before, nth, "right") - 1
        inside = (nth - self.before[word] + 1).astype(np.uint64)
        up_to_byte = (self.marks[word] >> np.uint64(7)) * _EACH
        reached = ((up_to_byte | _TOP) - inside * _EACH) & _TOP
        return word * 8 + 8 - np.bitwise_count(reached)


def cut_lines(data: np.ndarray, offsets: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(lines, prefix, middle)`` of each row: its number of lines, and the characters in its first two parts.

    ``offsets`` are the rows' places in ``data``. The cuts come after ``one`` and
    ``two`` modulo (lines + 1) lines, the smaller first. A last line need not end
    in a newline.
    """
    words = as_words(data)
    ends, characters = Marks(line_ends(words)), Marks(character_starts(words))
    start, stop = offsets[:-1], offsets[1:]
    before = ends.count(start)
    ended = ends.count(stop) - before
    lines = ended + ((stop > start) & (data[np.maximum(stop, 1) - 1] != ord("\n")) if len(data) else 0)
    cuts = []
    for wanted in np.sort([one % (lines + 1), two % (lines + 1)], axis=0):
        cut = np.where(wanted > ended, stop, start)
        inner = (wanted > 0) & (wanted <= ended)
        cut[inner] = ends.find((before + wanted)[inner] - 1) + 1
        cuts.append(characters.count(cut))
    return lines, cuts[0] - characters.count(start), cuts[1] - cuts[0]


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "prefix", "middle")]))
def _cuts(text: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    one, two = one.to_numpy(zero_copy_only=False), two.to_numpy(zero_copy_only=False)
    parts = [cut_lines(data, offsets, one[row:row + len(offsets) - 1], two[row:row + len(offsets) - 1])
             for row, data, offsets in arrays.chunks(text)]
    columns = [pa.array(np.concatenate(column).astype(np.int64)) for column in zip(*parts)] or [pa.array([], pa.int64())] * 3
    return pa.StructArray.from_arrays(columns, ["n", "prefix", "middle"])


def _draw(doc_id: Column, seed: int, nth: int) -> Column:
    """The ``nth`` random number of a document, 0 to 2**32 - 1: the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * nth - 7, 8), 16, 10).cast("long")


def restore(output: Column, form: Column) -> Column:
    """The document that ``output`` was made from."""
    part = F.split(output, _ANY_MARK)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first_percent: int = 50, seed: int = 7) -> DataFrame:
    """``docs`` with a fill-in-the-middle version of each text.

    Adds ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``, in place of input columns of these names. ``percent`` of the texts
    are rearranged, and of these ``suffix_first_percent`` as ``spm`` (suffix,
    prefix, middle), the others as ``psm``. The rest is ``plain``: the text as it
    is, with null part lengths. So are empty texts, null ones (read as empty) and
    texts that hold a mark themselves. Rows that repeat a ``doc_id`` are cut at the
    same random numbers; a null ``doc_id`` counts as one more id.
    """
    text, draws = F.coalesce("text", F.lit("")), [_draw(F.col("doc_id"), seed, nth) for nth in (1, 2, 3, 4)]
    form = (F.when((text == "") | text.rlike(_ANY_MARK) | (draws[2] % 100 >= percent), "plain")
            .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    added = ("n", "form", "prefix_chars", "middle_chars", "output")
    kept = [F.col(f"doc.{c}") for c in docs.columns if c not in added]
    cut = docs.select(F.struct("*").alias("doc"), text.alias("text"), form.alias("form"), _cuts(text, draws[0], draws[1]).alias("cut"))
    prefix = F.substring("text", F.lit(1), F.col("cut.prefix"))
    middle = F.substring("text", F.col("cut.prefix") + 1, F.col("cut.middle"))
    suffix = F.substring("text", F.col("cut.prefix") + F.col("cut.middle") + 1, F.length("text"))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.col("text")))
    rearranged = F.col("form") != "plain"
    return cut.select(*kept, F.col("cut.n").alias("n"), "form", F.when(rearranged, F.col("cut.prefix")).alias("prefix_chars"),
                      F.when(rearranged, F.col("cut.middle")).alias("middle_chars"), output.alias("output"))


def document_infill(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of ``data_dir`` rearranged, as digests of the new text and of the text restored from it."""
    made = fill_in_middle(corpus.read(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
