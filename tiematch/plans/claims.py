"""Audits of submitted matchings (the ``claimed_pairs`` table) against list-file markets.

A claim names a market of ``list_lines``; its proposer view lists each proposer
with its partner and its acceptor view the acceptors' record. Audits return the
offending rows, and the summary turns them into a verdict per claim.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiematch.operators import audit as A
from tiematch.operators.solvers import KIRALY
from tiematch.plans import list_files as LF
from tiematch.session import read_table
from tiematch.sources import claims as C
from tiematch.sources.writers import write_lines_per_file

CLAIM = ["claim_id"]


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claimed_pairs")


def _lists(spark, data_dir):
    e = LF.parsed(spark, data_dir)
    return e, LF.side(e, LF.MEN), LF.side(e, LF.WOMEN)


def invalid_rows(claims: DataFrame, entries: DataFrame) -> DataFrame:
    men, women = LF.side(entries, LF.MEN), LF.side(entries, LF.WOMEN)
    return A.invalid_pairs(
        C.proposer_view(claims), men, women, CLAIM, "market_id", acceptor_view=C.acceptor_view(claims)
    )


def blocking_rows(claims: DataFrame, entries: DataFrame) -> DataFrame:
    men, women = LF.side(entries, LF.MEN), LF.side(entries, LF.WOMEN)
    edges = LF.edges_of(entries)
    return A.blocking_pairs(C.proposer_view(claims), edges, men, women, CLAIM, "market_id")


def invalid_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reason each claimed matching is invalid, one row per pair and reason."""
    return invalid_rows(C.one_market(load(spark, data_dir)), LF.parsed(spark, data_dir))


def blocking_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocking pairs of each claimed matching."""
    return blocking_rows(C.one_market(load(spark, data_dir)), LF.parsed(spark, data_dir))


def double_booked_acceptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptors a claim assigns to two or more proposers, with the proposers."""
    p = C.claimed_pairs(C.one_market(load(spark, data_dir)))
    return (
        p.groupBy("claim_id", "market_id", "acceptor_id")
        .agg(F.count("*").alias("proposers"), F.array_sort(F.collect_list("proposer_id")).alias("proposer_ids"))
        .where(F.col("proposers") >= 2)
    )


def claim_partner_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each side of every claimed pair ranks the other (NULL when unlisted)."""
    p = C.claimed_pairs(load(spark, data_dir))
    e = LF.parsed(spark, data_dir).where(F.col("candidate_id").isNotNull())
    pr = LF.side(e, LF.MEN).select(
        "market_id", F.col("owner_id").alias("proposer_id"), F.col("candidate_id").alias("acceptor_id"), F.col("rank").alias("p_rank")
    )
    ar = LF.side(e, LF.WOMEN).select(
        "market_id", F.col("owner_id").alias("acceptor_id"), F.col("candidate_id").alias("proposer_id"), F.col("rank").alias("a_rank")
    )
    k = ["market_id", "proposer_id", "acceptor_id"]
    return p.join(pr, k, "left").join(ar, k, "left").select(
        "claim_id", "market_id", "proposer_id", "acceptor_id", "p_rank", "a_rank"
    )


def audit_claims(claims: DataFrame, entries: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Verdict per claim; with ``out_dir`` also writes the invalid rows and blocking pairs."""
    claims = C.one_market(claims)
    inv = invalid_rows(claims, entries)
    blk = blocking_rows(claims, entries)
    if out_dir:
        inv.write.mode("errorifexists").parquet(f"{out_dir}/invalid_pairs")
        blk.write.mode("errorifexists").parquet(f"{out_dir}/blocking_pairs")
    n_pairs = C.claimed_pairs(claims).groupBy("claim_id").agg(F.count("*").alias("pairs"))
    n_inv = inv.groupBy("claim_id").agg(F.count("*").alias("invalid"))
    n_blk = blk.groupBy("claim_id").agg(F.count("*").alias("blocking"))
    out = C.claim_markets(claims).join(n_pairs, "claim_id", "left").join(n_inv, "claim_id", "left").join(n_blk, "claim_id", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    valid = z("invalid") == 0
    stable = F.when(valid, z("blocking") == 0)
    return out.select(
        "claim_id",
        "market_id",
        z("pairs").alias("pairs"),
        z("invalid").alias("invalid"),
        F.when(valid, z("blocking")).alias("blocking"),
        valid.alias("valid"),
        stable.alias("stable"),
        (valid & F.coalesce(stable, F.lit(False))).alias("verdict"),
    )


def audit_claimed_matchings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validity, blocking pairs and the overall verdict of every claimed matching."""
    return audit_claims(load(spark, data_dir), LF.parsed(spark, data_dir), out_dir)


def render_matching_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each claimed matching as ``(proposer,acceptor)`` text lines; written per claim with ``out_dir``."""
    lines = C.render_lines(load(spark, data_dir))
    if out_dir:
        write_lines_per_file(lines, out_dir, CLAIM, "line")
    return lines


def repair_claims(claims: DataFrame, edges: DataFrame, solved: DataFrame) -> DataFrame:
    """A valid and stable matching for every claim and market that it names.

    Sound claims keep their pairs. All others get ``solved``, the stable matching of their market, so that one
    solve serves every claim on it. ``kept`` marks pairs that the claim had.
    """
    named = claims.select("claim_id", "market_id", F.col("market_id").alias("judged_in")).distinct()
    pairs = C.claimed_pairs(claims).withColumn("judged_in", F.col("market_id"))
    matching, pair = ["claim_id", "judged_in"], ["proposer_id", "acceptor_id"]
    unlisted = pairs.join(edges, ["market_id", *pair], "left_anti").select(*matching)
    double = [pairs.groupBy(*matching, side).count().where("count > 1").select(*matching) for side in pair]
    # The pairs' own edges have all ranks that a claim without unlisted pairs needs.
    side = lambda owner, candidate, rank: edges.select(
        "market_id", F.col(owner).alias("owner_id"), F.col(candidate).alias("candidate_id"), F.col(rank).alias("rank")
    )
    lists = side(*pair, "p_rank"), side(*reversed(pair), "a_rank")
    blocking = A.blocking_pairs(pairs, edges, *lists, matching, "market_id").select(*matching)
    empty = named.join(pairs, matching, "left_anti").select(*matching)
    unsound = reduce(DataFrame.unionByName, [unlisted, *double, blocking, empty]).distinct()
    sound = pairs.join(unsound, matching, "left_anti").select("claim_id", "market_id", *pair, F.lit(True).alias("kept"))
    new = named.join(unsound, matching).select("claim_id", "market_id").join(solved, "market_id")
    had = pairs.select("claim_id", "market_id", *pair, F.lit(True).alias("had"))
    new = new.join(had, ["claim_id", "market_id", *pair], "left")
    return sound.unionByName(
        new.select("claim_id", "market_id", *pair, F.coalesce("had", F.lit(False)).alias("kept"))
    )


def repair_claimed_matchings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submitted matching made valid and stable; those that already are stay as they are."""
    edges, res = LF.solve_markets(spark, LF.parsed(spark, data_dir), KIRALY)
    return repair_claims(load(spark, data_dir), edges, res.pairs)
