"""Jobs over generation requests (the ``gen_requests`` table): random markets on demand."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiematch.operators import prefs as P
from tiematch.operators import solvers as SV
from tiematch.operators.audit import verify_solution
from tiematch.session import new_work_dir, read_table
from tiematch.sources import generate as G
from tiematch.sources.writers import write_matching

KEYS = ["request_id"]


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gen_requests")


def validate_gen_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted or rejected (with a reason) for every distinct request, defaults applied."""
    return G.validate_gen_requests(load(spark, data_dir)).drop("n", "pi", "seed")


def markets(requests: DataFrame) -> DataFrame:
    return G.generate_market(G.validate_gen_requests(requests).where("accepted"))


def generate_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """The random market of every accepted request."""
    return markets(load(spark, data_dir))


def generated_list_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean list length and mean ties per side of every generated market."""
    return G.market_stats(markets(load(spark, data_dir)))


def run_generated(
    spark: SparkSession,
    requests: DataFrame,
    out_dir: str | None = None,
    num_partitions: int | None = None,
    algorithm: str = SV.KIRALY,
) -> dict:
    """Validate requests, generate, profile, match, verify and optionally write each market.

    Returns DataFrames ``pairs``, ``rejected``, ``stats`` and ``verdict`` and the
    solve time. With ``out_dir``, writes the pairs per request as text lines and
    the reports as Parquet.
    """
    checked = G.validate_gen_requests(requests)
    market = G.generate_market(checked.where("accepted"))
    m_dir = new_work_dir(spark, "market")
    market.write.parquet(m_dir)
    market = spark.read.parquet(m_dir)
    stats = G.market_stats(market)
    p = market.where(F.col("side") == "proposer").drop("side")
    a = market.where(F.col("side") == "acceptor").drop("side")
    edges = P.mutual_edges(p, a, KEYS)
    t0 = time.time()
    res = SV.solve(edges, algorithm, keys=KEYS, num_partitions=num_partitions)
    solve_seconds = time.time() - t0
    verdict = verify_solution(res.pairs, edges, KEYS, checked.where("accepted").select(*KEYS))
    rejected = checked.where(~F.col("accepted")).select("request_id", "reason")
    if out_dir:
        write_matching(res.pairs, f"{out_dir}/pairs", KEYS)
        rejected.write.mode("errorifexists").parquet(f"{out_dir}/rejected")
        stats.write.mode("errorifexists").parquet(f"{out_dir}/stats")
        verdict.write.mode("errorifexists").parquet(f"{out_dir}/verdict")
    return {"pairs": res.pairs, "rejected": rejected, "stats": stats, "verdict": verdict, "solve_seconds": solve_seconds}


def match_generated_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kiraly's matching of the market of every accepted request."""
    return run_generated(spark, load(spark, data_dir))["pairs"]
