"""Compress vectors to short codes: each part of a vector becomes the index of a codebook entry.

Vectors are cut into equal parts, and k-means finds a codebook for every part position.
All arithmetic is on integers, so results do not depend on partitioning or on the machine.

Between rounds, a part remembers its closest entries in order, a lower bound of its distance
to each, and one outer bound for all other entries (adaptive bounds after Drake and Hamerly).
When the entries move, the bounds shrink by how far they moved. A part whose distance to its own
entry is below all bounds keeps it; where bounds are too weak, distances are computed
exactly, to the remembered entries if the outer bound allows, else to all. How many entries are
used follows from how many such checks needed. Bounds are stored in 16 bits, rounded down.

Rows are dropped if their vector is NULL, has a NULL or non-finite component, cannot be cut
into equal parts, or is not as long as that of the smallest ``vec_id``. Components beyond
+-65,536 count as that, so that squares fit 64 bits. Repeated rows are coded alike and each
counts. An empty table gives an empty one; other columns, whatever their names, are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tiematch.llm.tables import save
from tiematch.session import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 24


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype("f8") * SCALE), -LARGEST, LARGEST).astype("i8")


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis, exactly."""
    return ((a - b) ** 2).sum(-1)


def rounded_down(x: np.ndarray) -> np.ndarray:
    """16-bit numbers that are not above ``x``."""
    low = np.minimum(x, 65504).astype("f2")
    return np.where(np.isinf(x), np.float16(np.inf), np.where(low > x, np.nextafter(low, np.float16(-np.inf)), low))


def closest(x: np.ndarray, book: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indices and squared distances of the ``keep`` closest entries, and a bound for the others."""
    k = len(book)
    keys = np.stack([squares(x, entry) for entry in book], 1) * k + np.arange(k)
    if keep == k:
        keys.sort(1)
        return keys % k, keys // k, np.full(len(x), np.inf)
    keys.partition(keep, 1)
    first = np.sort(keys[:, :keep], 1)
    return first % k, first // k, np.sqrt(keys[:, keep] // k)


def reassign(
    x: np.ndarray, book: np.ndarray, near: np.ndarray, low: np.ndarray, moved: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Find each part's entry again after the entries ``moved``.

    ``near`` holds remembered entries, the part's own first; ``low`` their bounds and the outer one.
    Returns both anew, the squared distances to the own entries, and how many entries each check needed.
    """
    keep = near.shape[1]
    low = np.hstack([low[:, :-1] - moved[near], low[:, -1:] - moved.max()])
    found = squares(x, book[near[:, 0]])
    low[:, 0] = np.sqrt(found)
    reach = low[:, :1] * (1 + 1e-9)
    weak = low[:, 1:] <= reach
    outside = weak[:, -1]
    inside = ~outside & weak.any(1)
    used = np.where(outside, keep, 1 + weak.sum(1))
    order = np.argsort(low[:, :-1], 1)
    near, low[:, :-1] = np.take_along_axis(near, order, 1), np.take_along_axis(low[:, :-1], order, 1)
    if inside.any():
        keys = squares(x[inside, None], book[near[inside]]) * len(book) + near[inside]
        keys.sort(1)
        near[inside], found[inside] = keys % len(book), keys[:, 0] // len(book)
        low[inside, :-1] = np.sqrt(keys // len(book))
    if outside.any():
        near[outside], far, low[outside, -1] = closest(x[outside], book, keep)
        found[outside], low[outside, :-1] = far[:, 0], np.sqrt(far)
    return near, low, found, used


def assign(vectors: DataFrame, books: np.ndarray, moved: np.ndarray | None, keep: int) -> DataFrame:
    """Give every part its closest entry in ``books`` (parts, entries, width).

    The first time, ``vectors`` has ``embedding`` and ``moved`` is None; later it is the result of the time before.
    Besides a row per vector, every task adds one whose ``sums`` hold, per part position and entry, the sum and
    number of its parts, followed by how often a check used how many remembered entries.
    """
    parts, k, width = books.shape
    names = ["vec_id", "label", "numbers", "near", "low", "error", "sums"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, uses = np.zeros((parts, k, width + 1), "i8"), np.zeros(k + 1, "i8")
        binary = lambda a: pa.array([row.tobytes() for row in a], pa.binary())
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            if moved is None:
                x = whole_numbers(batch.column("embedding").flatten().to_numpy(zero_copy_only=False))
            else:
                read = lambda name, kind: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind)
                x = read("numbers", "<i4").astype("i8")
                old_near = read("near", "u1").reshape(n, parts, -1).astype("i8")
                old_low = read("low", "<f2").reshape(n, parts, -1).astype("f8")
            x = x.reshape(n, parts, width)
            near, low, error = np.empty((n, parts, keep), "u1"), np.empty((n, parts, keep + 1), "<f2"), np.zeros(n, "i8")
            for p in range(parts):
                if moved is None:
                    entries, far, outer = closest(x[:, p], books[p], keep)
                    bounds, found = np.column_stack([np.sqrt(far), outer]), far[:, 0]
                else:  # entries that are no longer remembered go under the outer bound
                    bounds = np.column_stack([old_low[:, p, :keep], old_low[:, p, keep:].min(1)])
                    entries, bounds, found, used = reassign(x[:, p], books[p], old_near[:, p, :keep], bounds, moved[p])
                    uses += np.bincount(used, minlength=k + 1)
                near[:, p], low[:, p], error = entries, rounded_down(bounds), error + found
                for i in range(width):  # whole numbers below 2^53 stay exact as weights
                    sums[p, :, i] += np.bincount(entries[:, 0], x[:, p, i], k).astype("i8")
                sums[p, :, width] += np.bincount(entries[:, 0], minlength=k)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), binary(x.astype("<i4")), binary(near), binary(low),
                 pa.array(error), pa.nulls(n, pa.list_(pa.int64()))], names
            )
        nothing = [pa.nulls(1, kind) for kind in (id_type, label_type, pa.binary(), pa.binary(), pa.binary(), pa.int64())]
        total = pa.array([np.concatenate([sums.ravel(), uses])], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*nothing, total], names)

    id_type, label_type = (to_arrow_type(vectors.schema[c].dataType) for c in names[:2])
    schema = StructType([vectors.schema[c] for c in names[:2]])
    for name in names[2:5]:
        schema.add(name, BinaryType())
    return vectors.mapInArrow(run, schema.add("error", LongType()).add("sums", ArrayType(LongType())))


def sums_of(assigned: DataFrame, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tasks' sums added up, as many numbers as the codebooks have."""
    parts, k, width = books.shape
    rows = assigned.where("sums IS NOT NULL").select(F.posexplode("sums").alias("place", "value"))
    total = np.zeros(parts * k * (width + 1) + k + 1, "i8")
    for r in rows.groupBy("place").agg(F.sum("value").alias("value")).collect():
        total[r.place] = r.value
    return total[: -k - 1].reshape(parts, k, width + 1), total[-k - 1 :]


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``vec_id, embedding, label``), and the codebooks (parts, entries, width).

    The codes have ``vec_id``, ``label``, ``code`` (bytes in part order) and ``error`` (squared distance of the
    vector to what its code stands for). The smallest ids' vectors are the first entries; there are at most 256.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    valid = vectors.select("vec_id", "label", "embedding").where(finite & (F.size("embedding") % parts == 0))
    valid = valid.where(F.size("embedding") > 0)
    seeds = [r.embedding for r in valid.orderBy("vec_id", "embedding").limit(entries).collect()]
    length = len(seeds[0]) if seeds else parts
    kept = valid.where(F.size("embedding") == length)
    if any(len(s) != length for s in seeds):
        seeds = [r.embedding for r in kept.orderBy("vec_id", "embedding").limit(entries).collect()]
    books = whole_numbers(np.array(seeds, "f8").reshape(-1, parts, length // parts)).transpose(1, 0, 2)
    k = books.shape[1]
    if not k:
        coded = kept.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error"))
        return coded, books
    keep, state, moved = max(1, k // 4), kept, None
    for _ in range(rounds):
        state = save(assign(state, books, moved, keep), "vector-codes")
        sums, uses = sums_of(state, books)
        new = np.where(sums[..., -1:] > 0, sums[..., :-1] // np.maximum(sums[..., -1:], 1), books)
        books, moved = new, np.sqrt(squares(new, books)) * (1 + 1e-9)
        state = state.where("sums IS NULL")
        if uses.any():  # enough for nearly all checks
            enough = int(np.searchsorted(uses.cumsum(), 0.95 * uses.sum()))
            keep = min(keep, max(1, k // 8, enough))
    coded = assign(state, books, moved, keep).where("sums IS NULL")
    first = lambda i: F.substring("near", i * keep + 1, 1)
    return coded.select("vec_id", "label", F.concat(*map(first, range(parts))).alias("code"), "error"), books


def coded_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code and error, the error of all vectors with its label, and the codebooks' checksum."""
    coded, books = compress(read_table(spark, data_dir, "embeddings"))
    coded = save(coded, "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["label"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256")
    )
