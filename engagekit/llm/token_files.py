"""Token ids in ORC files, for training jobs that read them in parallel.

Documents are sorted by id, encoded where they lie, and written as one file for
each task. ORC packs the ids in integer runs; its stripes can be read by separate
tasks, and row indexes and Bloom filters on the document id let a reader skip all
others. Each row also has its place in the whole stream of tokens, so that a
reader can begin anywhere.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.llm import arrays, corpus
from engagekit.session import new_run_dir

#: Encoded words that a worker remembers, and the bytes from which a word is too long for that.
KNOWN_WORDS = 1_000_000
LONG_WORD = 64
#: Kinds of bytes. No white space of any script begins with an "other" one.
_LETTER, _MARK, _OTHER = 1, 2, 3
_KIND = np.zeros(256, np.uint8)
_KIND[0x21:0x7F] = _MARK
_KIND[[*range(0x30, 0x3A), *range(0xC3, 0xE1), *range(0xE4, 0x100)]] = _OTHER
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER


def word_starts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 texts begin a word that a byte-level tokenizer encodes alike wherever it stands; ``rows`` are the texts' first bytes.

    These are the space before a word, the first mark after a letter, and a single line break and what follows it.
    """
    kind = _KIND[data]
    before, after = np.roll(kind, 1), np.roll(kind, -1)
    before[rows] = after[rows - 1] = 0
    line = (data == 0x0A) & (before > 0) & (after > 0)
    starts = (data == 0x20) & (after > 0) | (before == _LETTER) & (kind == _MARK) | line
    starts[1:] |= line[:-1]
    starts[rows] = True
    return starts


class Encoder:
    """Encodes texts with a tokenizer, each distinct word once.

    Byte-level tokenizers begin a new piece at certain places whatever stands
    around them, so what lies between can be encoded apart. Texts for other
    tokenizers, and texts that hold special tokens, are encoded as a whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
                        and not parts.get("normalizer") and not parts.get("truncation") and not parts.get("padding"))
        self.special = [token["content"] for token in parts.get("added_tokens", [])]
        self.known: dict[bytes, bytes] = {}

    def _encode(self, words: list[bytes]) -> list[bytes]:
        return [array("i", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast([word.decode() for word in words], add_special_tokens=False)]

    def _known(self, words: list[bytes]) -> list[bytes]:
        """The ids of distinct words."""
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = words
        self.known.update(zip(new, self._encode(new)))
        ids = [self.known[word] for word in words]
        for word in new:
            if len(word) >= LONG_WORD:
                del self.known[word]
        return ids

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        coded = [text.encode() for text in texts]
        ends = np.cumsum([0, *map(len, coded)])
        data = np.frombuffer(b"".join(coded), np.uint8)
        starts = word_starts(data, ends[:-1][np.diff(ends) > 0])
        for i, text in enumerate(texts):
            if not self.by_word or any(token in text for token in self.special):
                starts[ends[i] + 1:ends[i + 1]] = False
        places = np.append(np.flatnonzero(starts), len(data))
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)]).dictionary_encode()
        known = self._known(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        bounds = np.cumsum([0, *map(len, known)]) // 4
        lists = pa.LargeListArray.from_arrays(bounds, np.frombuffer(b"".join(known), np.int32)).take(words.indices)
        values, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()[np.searchsorted(places, ends)]
        return [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _encoded(definition: str, end_id: int):
    """Rows of ``doc_id, shard, text`` as ``doc_id, shard, before, n_tokens, ids``; ``before`` counts the ids before a row in its task."""
    end = array("i", [end_id]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written = _encoder(definition), 0
        for batch in batches:
            for row, data, offsets in arrays.chunks(batch["text"]):
                texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]
                ids = [found + end for found in encoder.ids(texts)]
                n_tokens = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                ends = np.cumsum(n_tokens)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), np.frombuffer(b"".join(ids), np.int32))
                same = batch.slice(row, len(ids))
                yield pa.RecordBatch.from_arrays([same["doc_id"], same["shard"], pa.array(written + ends - n_tokens), pa.array(n_tokens), lists],
                                                 ["doc_id", "shard", "before", "n_tokens", "ids"])
                written += int(ends[-1])

    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode the texts of ``docs`` (``doc_id, text``) into new files under ``path``.

    ``tokenizer`` is the file of a tokenizer on the machine that starts the job.
    Each document ends in ``end_id``; null and empty texts are nothing else. Rows
    are in ascending order of ``doc_id``, null first, and those that repeat one in
    the order of a hash of their text.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    ordered = docs.select("doc_id", "text").orderBy("doc_id", F.xxhash64("text")).select("doc_id", F.spark_partition_id().alias("shard"), "text")
    schema = T.StructType([docs.schema["doc_id"], T.StructField("shard", T.IntegerType()), T.StructField("before", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    encoded = ordered.mapInArrow(_encoded(definition, end_id), schema)
    encoded.write.option("orc.bloom.filter.columns", "doc_id").orc(f"{path}/tokens")
    # A row for each file: where it begins in the stream of all tokens.
    sizes = docs.sparkSession.read.orc(f"{path}/tokens").groupBy("shard").agg(F.max(F.col("before") + F.col("n_tokens")).alias("size"))
    begins = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    sizes.select("shard", begins.alias("begins")).write.orc(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` from the files under ``path``; ``start`` counts the ids of all documents before.

    A filter on ``doc_id`` reads only the stripes that may hold it.
    """
    tokens, shards = spark.read.orc(f"{path}/tokens"), spark.read.orc(f"{path}/shards")
    return tokens.join(shards, "shard").select("doc_id", (F.col("begins") + F.col("before")).alias("start"), "n_tokens", "ids")


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Checksum of token ids, taken as little-endian unsigned 32-bit integers."""
    places, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<u4")
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(places[:-1], places[1:])], pa.int64())


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents of ``data_dir`` and describe what the files hold."""
    path = new_run_dir(spark, "tokens")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(corpus.read(spark, data_dir, "documents"), path, tokenizer)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
