"""Find benchmark passages, also reworded ones, in documents.

1. Benchmark texts are cut into passages of at most ``PASSAGE`` words. Their
   TF-IDF vectors (document frequencies counted over the whole corpus) get a
   low-dimensional latent space by a distributed randomised SVD.
2. Every stretch of every document is folded into that space and compared by
   cosine with the passages of about its length.
3. Candidates are confirmed by the longest common subsequence of words: a leak
   shares ``SHARE`` of the passage, or ``LOOSE_SHARE`` of it together with the
   passage's answer (its last words) word for word.

Passages that stand in a document word for word are looked up by their first words
instead, so none is missed, however large the benchmark.

The benchmark is taken in blocks of bounded size, each compared with all
documents. Words ignore ASCII punctuation and letter case. Passages of fewer than
``SHORTEST`` words must occur whole. NULL and word-free texts match nothing;
repeated documents and benchmark rows are each reported; empty tables give no row.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiematch.llm.tables import save
from tiematch.session import read_table

PASSAGE = 64
WIDTHS = (16, 32, 64)  # of stretches, each the double of the one before
MARGIN = 32
RANK = 64
HIGHEST_RANK = 256
BLOCK = 2000
MIN_COSINE = 0.6
SHARE = 0.8
LOOSE_SHARE = 0.6
ANSWER = 6
SHORTEST = 8
_SLICE = 1 << 16
_TABLE_BITS = 18
_PUNCTUATION = string.punctuation.encode()


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(None, _PUNCTUATION).split()


def cut(words: list[bytes]) -> list[list[bytes]]:
    """Passages of equal length, at most ``PASSAGE`` words each."""
    n = -(-len(words) // PASSAGE)
    return [words[len(words) * i // n : len(words) * (i + 1) // n] for i in range(n)]


def _word_ids(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Documents as positions in the vocabulary, -1 for other words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = shared.value.get
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                rows = batch.slice(i, 512)
                ids = [np.array([get(w, -1) for w in normal_words(t)], np.int32) for t in rows.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(look_up, "doc_id bigint, ids array<int>")


def _lists(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Values and offsets of a batch's ``ids``."""
    column = batch.column("ids")
    offsets = column.offsets.to_numpy().astype("int64")
    return column.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]


def _document_frequencies(ids: DataFrame, n_words: int) -> np.ndarray:
    """In how many documents each vocabulary word occurs; partitions send one row per word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_words, np.int64)
        for batch in batches:
            values, offsets = _lists(batch)
            for a, b in zip(offsets, offsets[1:]):
                found = np.unique(values[a:b])
                total[found[found >= 0]] += 1
        words = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(total[words])], ["word", "n"])

    result = np.zeros(n_words)
    for word, n in ids.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect():
        result[word] = n
    return result


def latent_space(spark: SparkSession, rows: list[list[int]], idf: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Top right singular vectors (words x rank) of the rows' TF-IDF matrix, by randomised SVD.

    Each task multiplies its rows with a random matrix and back; the products are
    summed per word, and an orthogonal basis of them is turned into singular
    vectors by a second sum over the rows.
    """
    n_words = len(idf)
    rank = min(rank, n_words)
    table = spark.createDataFrame([(r,) for r in rows], "ids array<int>").repartition(8)

    def product(basis: np.ndarray, back: bool) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((n_words if back else rank, rank))
            for batch in batches:
                values, offsets = _lists(batch)
                for a, b in zip(offsets, offsets[1:]):
                    words, counts = np.unique(values[a:b], return_counts=True)
                    weights = counts * idf[words]
                    weights = weights / (np.linalg.norm(weights) or 1)
                    image = weights @ basis[words]
                    if back:
                        total[words] += np.outer(weights, image)
                    else:
                        total += np.outer(image, image)
            kept = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(list(total[kept]), pa.list_(pa.float64()))], ["i", "v"])

        sums = [F.sum(F.col("v")[k]) for k in range(rank)]
        result = np.zeros((n_words if back else rank, rank))
        for i, *v in table.mapInArrow(run, "i bigint, v array<double>").groupBy("i").agg(*sums).collect():
            result[i] = v
        return result

    sketch = product(np.random.default_rng(7).standard_normal((n_words, rank)), True)
    basis, _ = np.linalg.qr(sketch)
    _, turn = np.linalg.eigh(product(basis, False))
    return basis @ turn[:, ::-1]


def common_words(passage: list[int], text: np.ndarray) -> int:
    """Length of the longest common subsequence, one machine operation per text word."""
    places: dict[int, int] = {}
    for i, w in enumerate(passage):
        places[w] = places.get(w, 0) | 1 << i
    every = free = (1 << len(passage)) - 1
    for w in text.tolist():
        if hit := places.get(w, 0) & free:
            free = (free + hit | free - hit) & every
    return len(passage) - free.bit_count()


def leaked_share(passage: list[int], text: np.ndarray) -> float:
    """Share of the passage found in the text, 0 where it doesn't count as a leak."""
    whole = np.array(passage, np.int32)
    if len(passage) < SHORTEST:
        return float(_contains(text, whole))
    share = common_words(passage, text) / len(passage)
    return share if share >= SHARE or share >= LOOSE_SHARE and _contains(text, whole[-ANSWER:]) else 0.0


def _contains(text: np.ndarray, part: np.ndarray) -> bool:
    if len(text) < len(part):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(text, len(part)) == part).all(axis=1).any())


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` words in a row, ``n`` a power of two."""
    hashes = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    k = 1
    while k < n:
        hashes = hashes[:-k] * np.uint64(0x9E3779B97F4A7C15 + 2 * k) + hashes[k:]
        k *= 2
    return hashes


class WholePassages:
    """Finds passages word for word, by the hash of their first 1, 2, 4 or 8 words."""

    def __init__(self, passages: list[np.ndarray]):
        self.passages = passages
        self.starts: dict[int, tuple[np.ndarray, dict[int, list[int]]]] = {}
        for i, passage in enumerate(passages):
            n = min(8, 1 << len(passage).bit_length() - 1)
            table, by_hash = self.starts.setdefault(n, (np.zeros(1 << _TABLE_BITS, bool), {}))
            start = run_hashes(passage[:n], n)[0]
            table[start >> np.uint64(64 - _TABLE_BITS)] = True
            by_hash.setdefault(int(start), []).append(i)

    def find(self, words: np.ndarray) -> set[int]:
        found: set[int] = set()
        for n, (table, by_hash) in self.starts.items():
            hashes = run_hashes(words, n)
            places = np.flatnonzero(table[hashes >> np.uint64(64 - _TABLE_BITS)])
            for at, start in zip(places.tolist(), hashes[places].tolist()):
                for i in by_hash.get(start, ()):
                    if i not in found and np.array_equal(words[at : at + len(self.passages[i])], self.passages[i]):
                        found.add(i)
        return found


def _search(ids: DataFrame, items: list[tuple[int, list[int]]], space: np.ndarray, idf: np.ndarray) -> DataFrame:
    weighted = np.vstack([space * idf[:, None], np.zeros(space.shape[1])]).astype(np.float32)  # the last row is for -1
    queries = np.array([weighted[q].sum(axis=0) for _, q in items])
    queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)
    lengths = np.array([len(q) for _, q in items])
    groups = []  # width, numbers and vectors of the passages to compare with stretches of that width
    for shorter, width in zip((SHORTEST - 1, *WIDTHS), WIDTHS):
        of_width = np.flatnonzero((lengths > shorter) & (lengths <= width))
        groups.append((width, of_width, queries[of_width].T))
    shared = ids.sparkSession.sparkContext.broadcast((weighted, groups, items))

    def candidates(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Starts and ends of stretches and the items close to them."""
        weighted, groups, _ = shared.value
        for a in range(0, len(words), _SLICE):
            part = words[a : a + _SLICE + PASSAGE]
            step = WIDTHS[0] // 2
            sums = np.add.reduceat(weighted[part], np.arange(0, len(part), step), axis=0)
            for width, of_width, vectors in groups:
                if width > 2 * step:
                    step *= 2
                    sums = np.add.reduceat(sums, np.arange(0, len(sums), 2), axis=0)
                if not len(of_width):
                    continue
                stretches = sums[:-1] + sums[1:] if len(sums) > 1 else sums
                least = MIN_COSINE * np.maximum(np.linalg.norm(stretches, axis=1, keepdims=True), 1e-9)
                for window, i in zip(*np.nonzero(stretches @ vectors >= least)):
                    start = a + int(window) * step
                    yield start, start + width, int(of_width[i])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted, _, items = shared.value
        arrays = [np.array(passage, np.int32) for _, passage in items]
        whole = WholePassages(arrays)
        known = np.zeros(len(weighted), bool)
        for batch in batches:
            values, offsets = _lists(batch)
            found = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), offsets, offsets[1:]):
                words = values[a:b]
                best = {items[i][0]: 1.0 for i in whole.find(words)}
                at, near = None, words[:0]
                for start, end, i in candidates(words):
                    item_id, passage = items[i]
                    if best.get(item_id) == 1:
                        continue
                    if (start, end) != at:  # mark the words around this stretch
                        known[near] = False
                        at, near = (start, end), words[max(0, start - MARGIN) : end + MARGIN]
                        known[near] = True
                    if known[arrays[i]].sum() < LOOSE_SHARE * len(passage):
                        continue
                    share = leaked_share(passage, near)
                    if share > best.get(item_id, 0):
                        best[item_id] = share
                known[near] = False
                found += [(doc_id, item_id, share) for item_id, share in best.items()]
            columns = zip(*found) if found else ([], [], [])
            types = (pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], ["doc_id", "item_id", "share"])

    return ids.mapInArrow(run, "doc_id bigint, item_id bigint, share double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share``: the largest share of a passage of the item in the document."""
    spark = docs.sparkSession
    n_blocks = max(1, -(-benchmark.count() // block))
    numbered = benchmark.select("item_id", "text", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)).alias("b"))
    result = None
    for b in range(n_blocks):
        passages = [(r.item_id, p) for r in numbered.where(F.col("b") == b).collect() for p in cut(normal_words(r.text))]
        vocabulary: dict[bytes, int] = {}
        items = [(i, [vocabulary.setdefault(w, len(vocabulary)) for w in p]) for i, p in passages]
        if not items:
            continue
        ids = save(_word_ids(docs, vocabulary), "document-words")
        n_docs = ids.count()
        idf = np.log((n_docs + 1) / (_document_frequencies(ids, len(vocabulary)) + 1)) + 0.01
        rank = min(max(RANK, len(items) // 8), HIGHEST_RANK)
        found = _search(ids, items, latent_space(spark, [p for _, p in items], idf, rank), idf)
        result = found if result is None else result.unionByName(found)
    if result is None:
        return spark.createDataFrame([], "doc_id bigint, item_id bigint, share double")
    return save(result.groupBy("doc_id", "item_id").agg(F.max("share").alias("share")), "leaks")


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and the share found."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
