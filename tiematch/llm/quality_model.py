"""A trained quality score for documents.

Each text is reduced to statistics that any language has (word lengths, repeats,
symbols, capitals). Random Fourier features turn them into an approximate
Gaussian kernel; a ridge regression on the labelled documents is solved from
normal equations that Spark sums over all partitions; isotonic calibration on
binned scores turns its output into a probability.

NULL and empty texts are scored like any other, from all-zero statistics. With no
usable labels every score is 0.5. Repeated documents and labels count each time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiematch.llm.tables import save
from tiematch.session import read_table

N_STATISTICS = 12
N_FEATURES = 128
WIDTH = 3.0  # of the kernel, in standard deviations
RIDGE = 1e-3  # per training row
BINS = 1000

_SYMBOLS = b"#*$%&|<>{}[]\\^~=+_@"
_CAPITALS = bytes(range(65, 91))
_DIGITS = b"0123456789"
_MARKS = b".,;:!?'\"()-"


def statistics(text: str | None) -> list[float]:
    """Statistics of one text, each on a bounded or logarithmic scale."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * N_STATISTICS
    n, size = len(words), len(data)
    share = lambda chars: (size - len(data.translate(None, chars))) / size
    lines = [x for x in data.split(b"\n") if x.strip()]
    lengths = np.fromiter(map(len, words), float, n)
    return [
        math.log1p(n),
        math.log1p(lengths.mean()),
        math.log1p(lengths.std()),
        math.log(len(set(words))) / math.log(n + 1),
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(zip(words, words[1:]))) / n,
        len(set(lines)) / len(lines),
        math.log1p(n / len(lines)),
        share(_SYMBOLS),
        share(_CAPITALS),
        share(_DIGITS),
        share(_MARKS),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "x"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, x array<double>")


class Kernel:
    """Random Fourier features of standardised statistics, with a constant."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        draw = np.random.default_rng(11)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1.0)
        self.turn = draw.standard_normal((len(mean), N_FEATURES)) / WIDTH
        self.shift = draw.uniform(0, 2 * np.pi, N_FEATURES)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        z = np.cos((x - self.mean) / self.deviation @ self.turn + self.shift) * math.sqrt(2 / N_FEATURES)
        return np.hstack([z, np.ones((len(x), 1))])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, N_STATISTICS)


def fit_ridge(train: DataFrame, kernel: Kernel) -> np.ndarray:
    """Weights from summed normal equations; ``train`` has ``x`` and ``y``."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((N_FEATURES + 1, N_FEATURES + 2))
        for batch in batches:
            z = kernel(_matrix(batch))
            total += z.T @ np.column_stack([z, batch.column("y").to_numpy(zero_copy_only=False)])
        if total.any():
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "v"])

    total = np.zeros((N_FEATURES + 1, N_FEATURES + 2))
    for i, j, v in train.mapInArrow(sums, "i bigint, j bigint, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        total[i, j] = v
    rows = total[-1, -2]  # the constant's square, summed
    return np.linalg.solve(total[:, :-1] + (RIDGE * rows + 1e-9) * np.eye(len(total)), total[:, -1])


def isotonic(scores: np.ndarray, counts: np.ndarray, positives: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbouring bins until the share of positives never falls; returns centres and shares."""
    blocks: list[list[float]] = []
    for s, n, p in zip(scores, counts, positives):
        blocks.append([s * n, n, p])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    s, n, p = np.array(blocks).T
    return s / n, p / n


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` for all ``docs``; ``labels`` (``doc_id``, ``quality``) are all used for training."""
    spark = docs.sparkSession
    rows = save(with_statistics(docs), "document-statistics")
    spread = [f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS)]
    moments = np.array(rows.agg(*spread).first(), float)
    kernel = Kernel(*np.nan_to_num(moments).reshape(2, -1))
    known = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("double").alias("y"))
    train = save(rows.join(known, "doc_id").select("x", "y"), "labelled-statistics")
    weights = fit_ridge(train, kernel)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kernel(_matrix(batch)) @ weights)], ["k", "s"])

    bins = train.select("y", "x").mapInArrow(predict, "k double, s double")
    bins = bins.groupBy(F.round(F.greatest(F.lit(-1), F.least(F.lit(2), "s")) * BINS)).agg(F.avg("s"), F.count("*"), F.sum("k"))
    found = np.array(sorted(tuple(r)[1:] for r in bins.collect()), float)
    centres, shares = isotonic(*found.T) if len(found) else (np.zeros(1), np.full(1, 0.5))

    def calibrated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in predict(batches):
            yield pa.RecordBatch.from_arrays([b.column("k"), pa.array(np.interp(b.column("s").to_numpy(), centres, shares))], ["doc_id", "score"])

    return rows.mapInArrow(calibrated, "doc_id bigint, score double")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; a third of the documents, chosen by a hash, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
