"""Near-duplicate documents by SimHash: fingerprints within a few differing bits.

Fingerprints are compared exactly, in tiles, with exclusive-or and bit counts.
Only fingerprints that agree in enough of their blocks can be close (with
``radius + 2`` blocks, two of them must be equal), so tiles are built per pair of
equal blocks; tiles of a crowded pair of blocks are cut by bit count, and tiles
whose bit counts differ by more than the radius never meet.

NULL and word-free texts have fingerprint 0, which is linked like any other.
Repeated rows share a fingerprint and so a group; an empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiematch.llm.components import connected_components
from tiematch.llm.tables import save
from tiematch.session import read_table

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
TILE = 2048


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text; a bit is set when over half of the shingle hashes have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed BIGINT."""

    @F.pandas_udf("bigint")
    def fp(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", fp("text").alias("fp"))


def _keyed(fps: DataFrame, radius: int) -> DataFrame:
    """One row per fingerprint and choice of blocks; close fingerprints share a row key."""
    n = radius + 2
    edges = [64 * i // n for i in range(n + 1)]
    masks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(n)]
    keys = []
    for i, pair in enumerate(combinations(masks, 2)):
        mask = int(np.uint64(sum(pair)).astype(np.int64))
        keys.append(F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(mask))))
    return fps.select("fp", F.explode(F.array(*keys)).alias("key"))


def _tiled(keyed: DataFrame, radius: int) -> DataFrame:
    """Rows for the tile comparisons: ``task``, ``side`` (0 or 1; 2 compares a tile with itself), ``fp``.

    A key with up to ``TILE`` fingerprints is one tile. Others are cut into tiles of
    one bit count each, and those again by a hash when they are too large; then
    every two tiles whose bit counts are within the radius form a task.
    """
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    rows = save(keyed.join(sizes, "key").withColumn("bits", F.bit_count("fp").cast("int")), "simhash-keys")
    small = rows.where(F.col("n") <= TILE).select(F.col("key").alias("task"), F.lit(2).alias("side"), "fp")
    large = rows.where(F.col("n") > TILE)
    cuts = large.groupBy("key", "bits").agg(F.ceil(F.count("*") / TILE).cast("int").alias("cuts"))
    per_key = cuts.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("bits", "cuts"))).alias("m"))
    own = large.join(per_key, "key").withColumn("cut", F.expr("pmod(xxhash64(fp), m[bits])").cast("int"))
    near = F.expr(
        f"flatten(transform(sequence(bits - {radius}, bits + {radius}),"
        " b -> transform(sequence(0, coalesce(m[b], 0)), c -> struct(b AS bits, c AS cut))))"
    )
    pairs = own.select("key", "fp", "m", F.struct("bits", "cut").alias("me"), F.explode(near).alias("you"))
    pairs = pairs.where("you.cut < coalesce(m[you.bits], 0)")
    task = F.xxhash64("key", F.least("me", "you"), F.greatest("me", "you"))
    side = F.when(F.col("me") == F.col("you"), 2).when(F.col("me") < F.col("you"), 0).otherwise(1)
    return small.unionByName(pairs.select(task.alias("task"), side.alias("side"), "fp"))


def _tile_links(a: np.ndarray, b: np.ndarray | None, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join the same groups as all close pairs of one tile, or of two."""
    fp = np.sort(a) if b is None else np.concatenate([a, b])
    near = np.bitwise_count(fp[:, None] ^ fp[None, :]) <= radius
    if b is not None:  # pairs inside a tile belong to another task
        near[: len(a), : len(a)] = near[len(a) :, len(a) :] = False
        np.fill_diagonal(near, True)
    label = np.arange(len(fp))
    while True:
        new = np.where(near, label[None, :], len(fp)).min(axis=1)
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(fp))
    yield fp[moved], fp[label[moved]]


def _links(tasks: DataFrame, radius: int) -> DataFrame:
    def compare(task: np.ndarray, side: np.ndarray, fp: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.r_[True, task[1:] != task[:-1]])
        sizes = np.diff(np.r_[starts, len(task)])
        small = np.repeat((sizes <= 64) & (side[starts] == 2), sizes)
        t, f = task[small], fp[small]
        for shift in range(1, 64):  # all pairs of all small tiles at once, by distance in the row order
            same = t[shift:] == t[:-shift]
            if not same.any():
                break
            x, y = f[shift:][same], f[:-shift][same]
            close = np.bitwise_count(x ^ y) <= radius
            yield x[close], y[close]
        for s, n in zip(starts, sizes):
            if n > 64 or side[s] != 2:
                one, fps = side[s : s + n], fp[s : s + n]
                if one[0] == 2:
                    yield from _tile_links(fps, None, radius)
                else:
                    yield from _tile_links(fps[one == 0], fps[one == 1], radius)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for b in batches:
            b = b if rest is None else pd.concat([rest, b], ignore_index=True)
            last = b["task"].to_numpy() == b["task"].iloc[-1] if len(b) else np.zeros(0, bool)
            rest, b = b[last], b[~last]
            yield from out(b)
        if rest is not None:
            yield from out(rest)

    def out(b: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(b):
            fps = b["fp"].to_numpy().view(np.uint64)
            for x, y in compare(b["task"].to_numpy(), b["side"].to_numpy(), fps):
                yield pd.DataFrame({"a": x.view(np.int64), "b": y.view(np.int64)})

    dealt = tasks.repartition("task").sortWithinPartitions("task", "side")
    return dealt.mapInPandas(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``: the smallest ``doc_id`` reachable over close fingerprints."""
    prints = save(with_fingerprints(docs, shingle_words), "fingerprints")
    firsts = save(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprint-firsts")
    links = _links(_tiled(_keyed(firsts.select("fp"), radius), radius), radius)
    parts = save(connected_components(links), "fingerprint-groups")
    # Fingerprints without a close one are groups of their own.
    known = firsts.join(parts, F.col("fp") == F.col("node"), "left").withColumn("group", F.coalesce("component", "fp"))
    groups = known.groupBy("group").agg(F.min("first").alias("component_id"))
    ids = known.select("fp", "group").join(groups, "group").select("fp", "component_id")
    return prints.join(ids, "fp").select("doc_id", "fp", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its near-duplicate group."""
    found = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
