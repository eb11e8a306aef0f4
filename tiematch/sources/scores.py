"""Scored preference rows: ``market_id, side, owner_id, candidate_id, score, recorded_at``.

Scores are applied as upserts keyed by the entry ``(market_id, side, owner_id,
candidate_id)``: the row with the latest ``recorded_at`` wins, and among rows
recorded at the same time the highest score. That rule is order-free, so any
arrival order or batching gives the same table, and re-applying a row changes
nothing. Ranked lists follow from the current scores: higher score is better and
equal scores tie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiematch.operators.long_lists import gather_lists
from tiematch.operators.prefs import rank_prefs

ENTRY = ["market_id", "side", "owner_id", "candidate_id"]
OWNER = ["market_id", "side", "owner_id"]
PROPOSER = "proposer"
ACCEPTOR = "acceptor"


def usable(scores: DataFrame) -> DataFrame:
    """Rows that carry an entry: candidate and score present."""
    return scores.where(F.col("candidate_id").isNotNull() & F.col("score").isNotNull())


def current_scores(scores: DataFrame) -> DataFrame:
    """The current score of every entry, with ``versions``, the distinct (score, recorded_at) seen.

    One aggregation keyed by the entry; partial aggregation on the map side
    collapses repeats before the shuffle.
    """
    u = usable(scores).select(*ENTRY, "score", "recorded_at")
    latest = F.max(F.struct("recorded_at", "score"))
    return u.groupBy(*ENTRY).agg(
        latest.alias("cur"),
        F.count_distinct("score", "recorded_at").alias("versions"),
    ).select(*ENTRY, "cur.score", "cur.recorded_at", "versions")


def latest_scores(scores: DataFrame) -> DataFrame:
    """Entry key and current score only (no version count)."""
    u = usable(scores).select(*ENTRY, "score", "recorded_at")
    return u.groupBy(*ENTRY).agg(F.max(F.struct("recorded_at", "score")).alias("cur")).select(
        *ENTRY, F.col("cur.score").alias("score")
    )


def rank_scores(scores: DataFrame) -> DataFrame:
    """Ranked lists from scores: market_id, side, owner_id, candidate_id, score, rank, pos.

    ``rank`` is the dense rank by score descending, ``pos`` the row number by
    (score descending, candidate_id). An owner without entries keeps one row
    with NULL candidate, score, rank and pos.
    """
    # Rows are brought together by owner once; the latest scores and the ranks both follow from that.
    lists, long = gather_lists(scores, OWNER)
    ranked = rank_prefs(latest_scores(lists), ["market_id", "side"], "score", descending=True, long=long)
    has_entry = F.col("candidate_id").isNotNull() & F.col("score").isNotNull()
    empty = scores.groupBy(*OWNER).agg(F.bool_or(has_entry).alias("listed")).where("NOT listed").select(
        *OWNER,
        F.lit(None).cast("bigint").alias("candidate_id"),
        F.lit(None).cast("double").alias("score"),
        F.lit(None).cast("bigint").alias("rank"),
        F.lit(None).cast("bigint").alias("pos"),
    )
    return ranked.unionByName(empty)


def side(ranked: DataFrame, name: str) -> DataFrame:
    """One side of ranked lists, without the side column."""
    return ranked.where(F.col("side") == name).drop("side")
