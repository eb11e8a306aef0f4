"""Submitted matchings: ``claim_id, market_id, view, proposer_id, acceptor_id, submitted_at``.

``view`` is ``proposer`` (one row per proposer with its partner, NULL when
unmatched) or ``acceptor`` (the acceptors' record). Repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLAIM_PAIR = ["claim_id", "market_id", "proposer_id", "acceptor_id"]


def one_market(claims: DataFrame) -> DataFrame:
    """Claims with one market each: that of the claim's earliest row (the smallest id at equal times).

    A claim is one matching, so rows that name another market are judged in this one.
    """
    first = claims.groupBy("claim_id").agg(F.min(F.struct("submitted_at", "market_id"))["market_id"].alias("market_id"))
    return claims.drop("market_id").join(first, "claim_id")


def proposer_view(claims: DataFrame) -> DataFrame:
    """Distinct proposer-view rows (NULL acceptors included)."""
    return claims.where(F.col("view") == "proposer").select(*CLAIM_PAIR).distinct()


def acceptor_view(claims: DataFrame) -> DataFrame:
    """Distinct acceptor-view rows."""
    return claims.where(F.col("view") == "acceptor").select(*CLAIM_PAIR).distinct()


def claimed_pairs(claims: DataFrame) -> DataFrame:
    """Distinct proposer-view pairs with a partner."""
    return proposer_view(claims).where(F.col("acceptor_id").isNotNull())


def claim_markets(claims: DataFrame) -> DataFrame:
    """Every claim with its market."""
    return claims.select("claim_id", "market_id").distinct()


def render_lines(claims: DataFrame) -> DataFrame:
    """One ``(proposer,acceptor)`` text line per distinct claimed pair: claim_id, line."""
    return claimed_pairs(claims).select(
        "claim_id",
        F.format_string("(%d,%d)", "proposer_id", "acceptor_id").alias("line"),
    ).distinct()
