"""Jobs over nested preference lists (the ``pref_lists`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiematch.operators import prefs as P
from tiematch.operators import solvers as SV
from tiematch.operators.audit import verify_solution
from tiematch.session import read_table
from tiematch.sources import nested as N
from tiematch.sources.writers import canonical_lines, write_lines_per_file

KEYS = ["market_id"]
SIDES = ["market_id", "side"]


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pref_lists")


def lists_to_prefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested lists flattened into ranked entries; conflicting owners set aside."""
    return N.lists_to_prefs(load(spark, data_dir))


def conflicting_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owners given two or more different lists."""
    return N.conflicting_lists(load(spark, data_dir))


def export_lines(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Canonical lines of writable owners, and the owners that cannot be written.

    An owner cannot be written in the list-file format when its id or any of its
    candidates is below 1 (the sign of a token marks a tie).
    """
    bad = entries.where((F.col("owner_id") < 1) | (F.col("candidate_id") < 1)).select(
        "market_id", "side", "owner_id"
    ).distinct()
    ok = entries.join(bad, ["market_id", "side", "owner_id"], "left_anti")
    return canonical_lines(ok, SIDES), bad.withColumn("reason", F.lit("id_below_1"))


def export_pref_lists_as_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nested lists exported as list-file text, one file per market and side with ``out_dir``."""
    lines, bad = export_lines(N.lists_to_prefs(load(spark, data_dir)))
    if out_dir:
        write_lines_per_file(lines, f"{out_dir}/lists", SIDES)
        bad.write.mode("errorifexists").parquet(f"{out_dir}/unwritable")
    return lines


def match_nested_lists(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Kiraly's matching of every nested-list market.

    With ``out_dir``, writes the pairs as a table, the owners set aside and the
    per-market stability verdict.
    """
    lists = load(spark, data_dir)
    entries = N.lists_to_prefs(lists)
    p = entries.where(F.col("side") == "proposer").drop("side")
    a = entries.where(F.col("side") == "acceptor").drop("side")
    edges = P.mutual_edges(p, a, KEYS)
    res = SV.solve(edges, SV.KIRALY, keys=KEYS)
    if out_dir:
        res.pairs.write.mode("errorifexists").parquet(f"{out_dir}/pairs")
        N.conflicting_lists(lists).write.mode("errorifexists").parquet(f"{out_dir}/set_aside")
        verify_solution(res.pairs, edges, KEYS).write.mode("errorifexists").parquet(f"{out_dir}/verdict")
    return res.pairs
