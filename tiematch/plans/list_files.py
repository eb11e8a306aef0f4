"""Jobs over preference-list files (the ``list_lines`` table).

Each market has a ``men`` file (proposers' lists) and a ``women`` file
(acceptors' lists). Lines are parsed and judged; rejected lines go to a
quarantine with their reason and take no part in anything downstream.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiematch.operators import prefs as P
from tiematch.operators import solvers as SV
from tiematch.operators.audit import verify_solution
from tiematch.session import new_work_dir, read_table, written_once
from tiematch.sources import list_files as L
from tiematch.sources.writers import canonical_lines, write_lines_per_file, write_matching

KEYS = ["market_id"]
SIDES = ["market_id", "side"]
MEN, WOMEN = "men", "women"


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "list_lines")


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.read_pref_lines(load(spark, data_dir))


def side(entries: DataFrame, name: str) -> DataFrame:
    return entries.where(F.col("side") == name).drop("side")


def edges_of(entries: DataFrame) -> DataFrame:
    return P.mutual_edges(side(entries, MEN), side(entries, WOMEN), KEYS)


def read_pref_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per list entry, ranks shared by ties, empty lists kept as one NULL row."""
    return parsed(spark, data_dir)


def quarantine_pref_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected line with the first reason it fails."""
    return L.quarantine_pref_lines(load(spark, data_dir))


def repeated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines naming a candidate twice or more; only the first mention counts."""
    return L.repeated_candidates(load(spark, data_dir))


def empty_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners whose accepted line names nobody."""
    return P.empty_lists(parsed(spark, data_dir), SIDES)


def list_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and side: owners, entries, mean length, mean ties, longest list."""
    return P.list_stats(parsed(spark, data_dir), SIDES)


def tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tiers of tied candidates of every accepted list."""
    return P.tiers(parsed(spark, data_dir), SIDES)


def tier_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tiers of each size occur, and in how many owners' lists."""
    t = P.tiers(parsed(spark, data_dir), SIDES)
    return t.groupBy("market_id", "side", "tier_size").agg(
        F.count("*").alias("tiers"), F.count_distinct("owner_id").alias("owners")
    )


def mutual_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of each market that list each other, with both sides' rank and pos."""
    return edges_of(parsed(spark, data_dir))


def unknown_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids named in a file that have no accepted line on the other side."""
    e = parsed(spark, data_dir)
    other = F.when(F.col("side") == MEN, F.lit(WOMEN)).otherwise(F.lit(MEN))
    roster = e.select("market_id", other.alias("side"), F.col("owner_id").alias("candidate_id")).distinct()
    named = e.where(F.col("candidate_id").isNotNull())
    return (
        named.join(roster, ["market_id", "side", "candidate_id"], "left_anti")
        .groupBy("market_id", "side", "candidate_id")
        .agg(F.count_distinct("owner_id").alias("named_by"), F.min("rank").alias("best_rank"))
    )


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per market: rosters, entries, edges, one-sided entries, empty lists, rejects."""
    lines = load(spark, data_dir)
    e = L.read_pref_lines(lines)
    markets = lines.select("market_id").distinct()
    per_owner = e.groupBy("market_id", "side", "owner_id").agg(F.count("candidate_id").alias("n"))
    sides = per_owner.groupBy("market_id").agg(
        F.count_if(F.col("side") == MEN).alias("proposers"),
        F.count_if(F.col("side") == WOMEN).alias("acceptors"),
        F.sum("n").alias("entries"),
        F.count_if(F.col("n") == 0).alias("empty_lists"),
    )
    n_edges = edges_of(e).groupBy("market_id").agg(F.count("*").alias("edges"))
    rejected = L.quarantine_pref_lines(lines).groupBy("market_id").agg(F.count("*").alias("rejected_lines"))
    out = markets.join(sides, "market_id", "left").join(n_edges, "market_id", "left").join(rejected, "market_id", "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        "market_id",
        z("proposers").alias("proposers"),
        z("acceptors").alias("acceptors"),
        z("entries").alias("entries"),
        z("edges").alias("edges"),
        (z("entries") - 2 * z("edges")).alias("one_sided"),
        z("empty_lists").alias("empty_lists"),
        z("rejected_lines").alias("rejected_lines"),
    )


def canonical_pref_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted lists rewritten as canonical text, one line per owner.

    With ``out_dir``, also writes one text file per market and side, lines in owner order.
    """
    lines = canonical_lines(parsed(spark, data_dir), SIDES)
    if out_dir:
        write_lines_per_file(lines, out_dir, SIDES)
    return lines


def add_random_ties(spark: SparkSession, data_dir: str, pt: float = 0.2, seed: int = 42) -> DataFrame:
    """Parsed lists with their ranks replaced by random ties (chance ``pt`` per entry)."""
    return P.add_ties(parsed(spark, data_dir), SIDES, pt, seed)


def solve_markets(
    spark: SparkSession, entries: DataFrame, algorithm: str, num_partitions: int | None = None
) -> tuple[DataFrame, SV.MatchResult]:
    """The edges of parsed lists, saved once, and their matching."""
    edges = edges_of(entries)
    e_dir = new_work_dir(spark, "edges")
    edges.write.parquet(e_dir)
    edges = spark.read.parquet(e_dir)
    return edges, SV.solve(edges, algorithm, keys=KEYS, num_partitions=num_partitions)


def run_list_files(
    spark: SparkSession,
    list_lines: DataFrame,
    algorithm: str = SV.KIRALY,
    out_dir: str | None = None,
    num_partitions: int | None = None,
) -> dict:
    """Match every market held as list files and verify the result.

    Parses both files of each market (rejected lines go to ``quarantine``), solves
    on the mutual edges, verifies validity and stability per market, and with
    ``out_dir`` writes ``(proposer,acceptor)`` text lines per market plus the
    quarantine and the verdicts. Returns a dict of DataFrames (``pairs``,
    ``verdict`` with the rounds and solve time of each market, ``quarantine``) and
    the whole solve time in seconds.
    """
    entries = L.read_pref_lines(list_lines)
    t0 = time.time()
    edges, res = solve_markets(spark, entries, algorithm, num_partitions)
    solve_seconds = time.time() - t0
    markets = L.accepted_lists(list_lines).select("market_id").distinct()
    verdict = verify_solution(res.pairs, edges, KEYS, markets).join(res.market_rounds, KEYS, "left")
    quarantine = L.quarantine_pref_lines(list_lines)
    if out_dir:
        write_matching(res.pairs, f"{out_dir}/pairs", KEYS)
        quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
        verdict.write.mode("errorifexists").parquet(f"{out_dir}/verdict")
    return {
        "pairs": res.pairs,
        "verdict": verdict,
        "quarantine": quarantine,
        "solve_seconds": solve_seconds,
        "rounds": res.rounds,
    }


def match_list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kiraly's matching of every list-file market (the pairs)."""
    return run_list_files(spark, load(spark, data_dir), SV.KIRALY)["pairs"]


def run_recoverable(spark: SparkSession, list_lines: DataFrame, out_dir: str) -> DataFrame:
    """Match every market in a run that may be killed at any moment and started again.

    Start it with the same ``out_dir`` until it ends. The edges are saved once, the solver's state every
    20 rounds, and the ``(proposer,acceptor)`` lines of each market go to the one folder under ``pairs``
    that Spark has marked with ``_SUCCESS``; what a killed start left behind has no such mark. Returns
    one row per market with edges: their number, the matching's size, the rounds, the verdict and the
    milliseconds of solving over all starts.
    """
    edges = spark.read.parquet(
        written_once(spark, f"{out_dir}/edges", lambda path: edges_of(L.read_pref_lines(list_lines)).write.parquet(path))
    )
    res = SV.solve_or_resume(edges, f"{out_dir}/solve", algorithm=SV.KIRALY, keys=KEYS)
    written_once(spark, f"{out_dir}/pairs", lambda path: write_matching(res.pairs, path, KEYS))
    verdict = verify_solution(res.pairs, edges, KEYS).join(res.market_rounds, KEYS)
    return edges.groupBy(*KEYS).agg(F.count("*").alias("edges")).join(verdict, KEYS).select(
        *KEYS, "edges", F.col("pairs").alias("matching_size"), "rounds", F.col("verdict").alias("verified"), "solve_ms"
    )


def recoverable_market_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Match all list-file markets; with ``out_dir``, a killed run continues from its last save."""
    return run_recoverable(spark, load(spark, data_dir), out_dir or new_work_dir(spark, "market-run"))


def gale_shapley_list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gale-Shapley matching of every list-file market (the pairs)."""
    return run_list_files(spark, load(spark, data_dir), SV.GALE_SHAPLEY)["pairs"]


def verify_solver_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per market on Kiraly's own matching: counts of every kind of defect."""
    v = run_list_files(spark, load(spark, data_dir), SV.KIRALY)["verdict"]
    return v.select("market_id", "pairs", "unlisted", "double_booked", "blocking", "verdict")
