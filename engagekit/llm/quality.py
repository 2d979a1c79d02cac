"""Text quality learnt from labelled documents.

A document is described by a few statistics of its characters and words.
Random Fourier features turn a Gaussian kernel over those statistics into a
linear model, whose normal equations are sums over rows: each task adds up its
part and only the sums travel. An isotonic curve, fitted on predictions for
rows that a model has not seen, turns the raw fit into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import arrays, corpus

#: Fourier features, ridge penalty per training row, steps of the calibration curve.
FEATURES = 128
PENALTY = 1e-3
STEPS = 1000
#: A document with this score or more counts as good.
GOOD = 0.7
#: Remainder of crc32(doc_id) by 4 that is never learnt from, and those that are.
HELD_OUT = 2
FOLDS = (0, 1, 3)

_CLASSES = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "line": [10], "stop": b".,;:?'\"()-",
            "shout": b"!", "bar": b"|", "symbol": b"#$%&*+/<=>@[\\]^_`{}~", "other": range(128, 256)}
STATISTICS = [*_CLASSES, "log_bytes", "log_words", "word_bytes", "distinct_words", "repeated_words"]


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text; zeros for null and empty ones."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for row, data, offsets in arrays.chunks(texts):
        size = np.diff(offsets)
        start, end, first = arrays.word_spans(data, offsets)
        words, rows = np.diff(first), arrays.rows_of(first)
        part = out[row:row + len(size)]
        for k, members in enumerate(_CLASSES.values()):
            table = np.zeros(256, np.int64)
            table[list(members)] = 1
            sums = np.concatenate([[0], np.cumsum(table[data])])
            part[:, k] = np.sqrt((sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(size, 1))
        hashes = arrays.Rolling(arrays.byte_codes(data)).window(start, end)
        marked = np.sort((rows.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
        new = np.ones(len(marked), bool)
        new[1:] = marked[1:] != marked[:-1]
        distinct = np.bincount((marked[new] >> np.uint64(40)).astype(np.int64), minlength=len(size))
        again = np.bincount(rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])], minlength=len(size))
        some = np.maximum(words, 1)
        part[:, len(_CLASSES):] = np.stack([np.log1p(size) / 4, np.log1p(words) / 4,
                                            np.log1p(np.bincount(rows, end - start, len(size)) / some),
                                            distinct / some, np.sqrt(again / some)], 1)
    return out


def _fourier(x: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    draw = np.random.default_rng(11)
    directions = draw.standard_normal((x.shape[1], FEATURES)) / np.sqrt(x.shape[1])
    waves = np.cos((x - centre) / spread @ directions + draw.uniform(0, 2 * np.pi, FEATURES))
    return np.hstack([waves * np.sqrt(2 / FEATURES), np.ones((len(x), 1))])


@dataclass
class QualityModel:
    """Scores texts; small enough to travel with each task."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def score(self, text: Column) -> Column:
        """Probability that ``text`` is good, 0 to 1; null counts as empty."""

        @F.arrow_udf("double")
        def scores(texts: pa.Array) -> pa.Array:
            fit = _fourier(statistics(texts), self.centre, self.spread) @ self.weights
            return pa.array(np.interp(fit, self.raw, self.calibrated))

        return scores(text)


def _equations(centre: np.ndarray, spread: np.ndarray):
    """Sums of the normal equations over a task's rows, an entry for each fold and cell."""

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            for fold, rows in frame.groupby("fold"):
                z = np.hstack([_fourier(np.stack(rows["x"]), centre, spread), rows[["quality"]]])
                sums[fold] = sums.get(fold, 0) + z.T @ z
        for fold, total in sums.items():
            yield pd.DataFrame({"fold": fold, "cell": np.arange(total.size), "value": total.ravel()})

    return add_up


def _ridge(total: np.ndarray) -> np.ndarray:
    gram, target = total[:-1, :-1], total[:-1, -1]
    return np.linalg.solve(gram + np.eye(len(gram)) * (PENALTY * gram[-1, -1] + 1e-9), target)


def isotonic(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``value`` by weighted squares."""
    blocks: list[list[float]] = []
    for v, w in zip(value, weight):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks[-1]
            blocks[-1] = [(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2]
    return np.concatenate([np.full(n, v) for v, _, n in blocks])


def remainder(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4, F.lit(0)).cast("int")


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the ``labels`` (``doc_id, quality``) of ``docs`` outside the held-out quarter.

    Every such row counts; rows without a label or a document are left out, and
    repeated labels of one document count as their average. Without any usable
    row, every text scores 0.5.
    """
    fold = remainder(F.col("doc_id"))
    known = labels.where(fold != HELD_OUT).groupBy("doc_id").agg(F.avg("quality").alias("quality")).dropna()

    @F.arrow_udf("array<double>")
    def described(texts: pa.Array) -> pa.Array:
        return pa.array(list(statistics(texts)), pa.list_(pa.float64()))

    rows = corpus.saved(docs.where(fold != HELD_OUT).select("doc_id", described("text").alias("x")).join(known, "doc_id")
                        .select(fold.alias("fold"), "x", "quality"), "quality-rows")
    width = range(len(STATISTICS))
    moments = rows.agg(F.count("*").alias("n"), *[F.avg(F.col("x")[i]).alias(f"m{i}") for i in width],
                       *[F.stddev_pop(F.col("x")[i]).alias(f"s{i}") for i in width]).first()
    if not moments["n"]:
        zeros = np.zeros(len(STATISTICS))
        return QualityModel(zeros, zeros + 1, np.zeros(FEATURES + 1), np.array([0.0, 1.0]), np.array([0.5, 0.5]))
    centre = np.array([moments[f"m{i}"] for i in width])
    spread = np.maximum([moments[f"s{i}"] for i in width], 1e-3)
    cells = (rows.mapInPandas(_equations(centre, spread), "fold int, cell int, value double")
             .groupBy("fold", "cell").agg(F.sum("value").alias("value")).toPandas())
    side = FEATURES + 2
    sums = {f: part.sort_values("cell")["value"].to_numpy().reshape(side, side) for f, part in cells.groupby("fold")}
    total = sum(sums.values())
    unseen = {f: _ridge(total - part if len(sums) > 1 else total) for f, part in sums.items()}

    def binned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for f, part in frame.groupby("fold"):
                fit = _fourier(np.stack(part["x"]), centre, spread) @ unseen[f]
                yield pd.DataFrame({"step": np.clip(np.round(fit * STEPS), -STEPS, 2 * STEPS), "quality": part["quality"]})

    curve = (rows.mapInPandas(binned, "step double, quality double")
             .groupBy("step").agg(F.avg("quality").alias("quality"), F.count("*").alias("n")).toPandas().sort_values("step"))
    calibrated = isotonic(curve["quality"].to_numpy(), curve["n"].to_numpy())
    return QualityModel(centre, spread, _ridge(total), curve["step"].to_numpy() / STEPS, np.clip(calibrated, 0, 1))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs``, null and empty texts included."""
    score = fit_quality(docs, labels).score(F.col("text"))
    return (docs.select("doc_id", (remainder(F.col("doc_id")) == HELD_OUT).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents of ``data_dir``, learning from its labels."""
    return score_quality(corpus.read(spark, data_dir, "documents"), corpus.read(spark, data_dir, "labels"))
