"""Operators on preference tables.

A preference table has one row per list entry: ``keys..., owner_id,
candidate_id, rank, pos`` where ``keys`` identify a market and side (for
example ``market_id, side``). Lower rank is better and equal ranks tie; ``pos``
numbers the entries 1..k in list order. An owner with an empty list keeps one
row whose candidate, rank and pos are NULL, so rosters survive every step.

Every operator here is a plain DataFrame transformation: joins on full keys,
windows partitioned by one list, and aggregates with map-side combining. Lists that
come as one line or one array fit into a task; those gathered from rows may not, and
are ranked by ``long_lists``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiematch.functions.draws import uniform
from tiematch.operators.long_lists import rank_lists

PREF_STRUCT = "array<struct<rank:bigint,candidate_id:bigint>>"


def _keys(keys: Sequence[str] | str) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def rank_prefs(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    descending: bool = False,
    long: bool | None = None,
) -> DataFrame:
    """Rank valued rows per owner: ``rank`` is the dense rank by ``value`` (ties share
    it) and ``pos`` the row number by ``value`` then ``candidate_id``.

    ``rows`` holds ``keys..., owner_id, candidate_id`` and ``value``, which is kept.
    Rows with a NULL candidate are owners without entries and keep NULL rank and
    pos. ``long``: see :func:`tiematch.operators.long_lists.rank_lists`.
    """
    owner = [*_keys(keys), "owner_id"]
    has = F.col("candidate_id").isNotNull()
    ranked = rank_lists(rows.select(*owner, "candidate_id", value), owner, value, descending, long)
    return ranked.withColumns({c: F.when(has, F.col(c)) for c in ("rank", "pos")})


def with_roster(entries: DataFrame, roster: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add one NULL row for every roster owner that has no entry in ``entries``."""
    keys = _keys(keys)
    k = [*keys, "owner_id"]
    owners = entries.where(F.col("candidate_id").isNotNull()).select(*k).distinct()
    missing = roster.select(*k).distinct().join(owners, k, "left_anti")
    fill = missing
    for c in entries.columns:
        if c not in k:
            fill = fill.withColumn(c, F.lit(None).cast(entries.schema[c].dataType))
    return entries.where(F.col("candidate_id").isNotNull()).unionByName(fill.select(*entries.columns))


def mutual_edges(
    proposers: DataFrame, acceptors: DataFrame, keys: Sequence[str] = ("market_id",)
) -> DataFrame:
    """Pairs that list each other: ``keys..., proposer_id, acceptor_id, p_rank, p_pos, a_rank, a_pos``.

    ``proposers`` and ``acceptors`` are preference tables of the two sides
    (``owner_id, candidate_id, rank, pos`` plus ``keys``). The join is on the full
    pair, so a popular candidate does not concentrate work on one key.
    """
    keys = _keys(keys)
    p = proposers.where(F.col("candidate_id").isNotNull()).select(
        *keys,
        F.col("owner_id").alias("proposer_id"),
        F.col("candidate_id").alias("acceptor_id"),
        F.col("rank").alias("p_rank"),
        F.col("pos").alias("p_pos"),
    )
    a = acceptors.where(F.col("candidate_id").isNotNull()).select(
        *keys,
        F.col("candidate_id").alias("proposer_id"),
        F.col("owner_id").alias("acceptor_id"),
        F.col("rank").alias("a_rank"),
        F.col("pos").alias("a_pos"),
    )
    return p.join(a, [*keys, "proposer_id", "acceptor_id"], "inner")


def mirror(prefs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The other side's lists built from one side: each candidate lists the owners who
    named it, ranked by the rank they gave it (equal ranks tie), ``pos`` by
    ``(given_rank, candidate_id)``. Columns: keys..., owner_id, candidate_id,
    given_rank, rank, pos.
    """
    keys = _keys(keys)
    rev = prefs.where(F.col("candidate_id").isNotNull()).select(
        *keys,
        F.col("candidate_id").alias("owner_id"),
        F.col("owner_id").alias("candidate_id"),
        F.col("rank").alias("given_rank"),
    )
    return rank_lists(rev, [*keys, "owner_id"], "given_rank")


def add_ties(prefs: DataFrame, keys: Sequence[str], pt: float | Column, seed) -> DataFrame:
    """Replace ranks with random ties: pos 1 has rank 1, and each later entry repeats
    the previous rank with chance ``pt`` (independently), else takes the next one.

    The draw for an entry is keyed by its list and ``pos``, so the same seed gives
    the same ranks on every run and every retry.
    """
    keys = _keys(keys)
    ptc = pt if isinstance(pt, Column) else F.lit(float(pt))
    tie = (F.col("pos") > 1) & (uniform(seed, F.lit("tie"), *keys, "owner_id", "pos") < ptc)
    running = (
        Window.partitionBy(*keys, "owner_id")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    new_rank = F.sum(F.when(tie, 0).otherwise(1)).over(running)
    return prefs.withColumn(
        "rank", F.when(F.col("pos").isNotNull(), new_rank).cast("bigint")
    )


def tiers(prefs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tiers of each list: keys..., owner_id, rank, first_pos, tier_size, candidates (sorted)."""
    keys = _keys(keys)
    return (
        prefs.where(F.col("candidate_id").isNotNull())
        .groupBy(*keys, "owner_id", "rank")
        .agg(
            F.min("pos").alias("first_pos"),
            F.count("*").alias("tier_size"),
            F.array_sort(F.collect_list("candidate_id")).alias("candidates"),
        )
    )


def list_lengths(prefs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per owner: ``length`` (entries, 0 for an empty list) and ``ties`` (length - distinct ranks)."""
    keys = _keys(keys)
    return prefs.groupBy(*keys, "owner_id").agg(
        F.count("candidate_id").alias("length"),
        (F.count("candidate_id") - F.count_distinct("rank")).alias("ties"),
    )


def list_stats(prefs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per side: owners, entries, mean_length, mean_ties, max_length."""
    keys = _keys(keys)
    per_owner = list_lengths(prefs, keys)
    return per_owner.groupBy(*keys).agg(
        F.count("*").alias("owners"),
        F.sum("length").cast("bigint").alias("entries"),
        F.avg("length").cast("double").alias("mean_length"),
        F.avg("ties").cast("double").alias("mean_ties"),
        F.max("length").cast("bigint").alias("max_length"),
    )


def empty_lists(prefs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Owners whose list has no entry (they can never be matched)."""
    keys = _keys(keys)
    return (
        prefs.groupBy(*keys, "owner_id")
        .agg(F.count("candidate_id").alias("n"))
        .where(F.col("n") == 0)
        .select(*keys, "owner_id")
    )


def to_lists(prefs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Nested lists: keys..., owner_id, prefs = array of (rank, candidate_id) in pos order.

    An owner without entries gets an empty array, never NULL.
    """
    keys = _keys(keys)
    entry = F.struct(F.col("pos"), F.col("rank"), F.col("candidate_id"))
    listed = prefs.groupBy(*keys, "owner_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("candidate_id").isNotNull(), entry))).alias("e")
    )
    return listed.select(
        *keys,
        "owner_id",
        F.transform(
            "e", lambda x: F.struct(x["rank"].alias("rank"), x["candidate_id"].alias("candidate_id"))
        )
        .cast(PREF_STRUCT)
        .alias("prefs"),
    )


def from_lists(lists: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flatten nested lists (``prefs`` array of (rank, candidate_id)) into entries.

    Entries with a NULL rank or candidate are dropped; a repeated candidate keeps
    its entry with the smallest rank, then the earliest; entries are ordered by
    (given rank, array position); rank becomes the dense rank of the given rank,
    pos the position 1..k. An empty array gives one row with NULL candidate.
    """
    keys = _keys(keys)
    owner = [*keys, "owner_id"]
    ex = lists.select(*owner, F.posexplode_outer("prefs").alias("i", "e"))
    ex = ex.select(
        *owner,
        "i",
        F.col("e.rank").alias("given_rank"),
        F.col("e.candidate_id").alias("candidate_id"),
    )
    listed = ex.where(F.col("given_rank").isNotNull() & F.col("candidate_id").isNotNull())
    first = Window.partitionBy(*owner, "candidate_id").orderBy("given_rank", "i")
    listed = listed.withColumn("k", F.row_number().over(first)).where(F.col("k") == 1)
    w = Window.partitionBy(*owner)
    entries = listed.select(
        *owner,
        "candidate_id",
        F.dense_rank().over(w.orderBy("given_rank")).cast("bigint").alias("rank"),
        F.row_number().over(w.orderBy("given_rank", "i")).cast("bigint").alias("pos"),
    )
    empty = (
        lists.select(*owner)
        .distinct()
        .join(entries.select(*owner).distinct(), owner, "left_anti")
        .select(
            *owner,
            F.lit(None).cast("bigint").alias("candidate_id"),
            F.lit(None).cast("bigint").alias("rank"),
            F.lit(None).cast("bigint").alias("pos"),
        )
    )
    return entries.unionByName(empty)


def one_sided(entries: DataFrame, keys: Sequence[str], side_col: str, sides=("proposer", "acceptor")) -> DataFrame:
    """Entries that the named candidate does not return on the other side.

    Columns: keys..., side, owner_id, candidate_id, rank, known (the candidate is on
    the other side's roster).
    """
    keys = _keys(keys)
    a, b = sides
    other = F.when(F.col(side_col) == a, F.lit(b)).otherwise(F.lit(a))
    listed = entries.where(F.col("candidate_id").isNotNull())
    back = listed.select(
        *keys,
        other.alias(side_col),
        F.col("candidate_id").alias("owner_id"),
        F.col("owner_id").alias("candidate_id"),
    )
    roster = entries.select(
        *keys, other.alias(side_col), F.col("owner_id").alias("candidate_id"), F.lit(True).alias("known")
    ).distinct()
    unreturned = listed.join(back, [*keys, side_col, "owner_id", "candidate_id"], "left_anti")
    return unreturned.join(roster, [*keys, side_col, "candidate_id"], "left").select(
        *keys,
        side_col,
        "owner_id",
        "candidate_id",
        "rank",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )
