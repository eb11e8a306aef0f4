"""Jobs over benchmark instance files: the ``instance_files`` table (path, content) or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiematch.operators import prefs as P
from tiematch.operators import solvers as SV
from tiematch.operators.audit import verify_solution
from tiematch.plans.list_files import run_list_files
from tiematch.session import new_work_dir, read_table, saved
from tiematch.sources import instance_lines as L
from tiematch.sources import instances as I
from tiematch.sources.writers import write_matching

KEYS = ["instance_id"]


def load(spark: SparkSession, data_dir: str, files_dir: str | None = None) -> DataFrame:
    """The ``instance_files`` table, or the files in the folder ``files_dir``."""
    return I.read_instance_files(spark, files_dir) if files_dir else read_table(spark, data_dir, "instance_files")


def read_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of every valid instance, ids from line order."""
    return I.read_instances(load(spark, data_dir))


def instance_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared size and settings, line count and usability of every file."""
    return I.instance_headers(load(spark, data_dir))


def instance_list_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed list length and tie rate of each valid instance against its header."""
    files = load(spark, data_dir)
    e = I.read_instances(files)
    per_owner = e.groupBy("instance_id", "side", "owner_id").agg(
        F.count("candidate_id").alias("len"), F.count_distinct("rank").alias("ranks")
    )
    stats = per_owner.groupBy("instance_id", "side").agg(
        F.avg("len").cast("double").alias("mean_length"),
        F.avg(F.col("len") - F.col("ranks")).cast("double").alias("mean_ties"),
        F.sum(F.col("len") - F.col("ranks")).alias("ties"),
        F.sum(F.greatest(F.col("len") - 1, F.lit(0))).alias("non_first"),
    )
    head = I.judge_instances(files).where("valid").select("instance_id", "n", "pi_pct")
    return stats.join(head, "instance_id").select(
        "instance_id",
        "side",
        "mean_length",
        "mean_ties",
        (F.col("n") * (1 - F.col("pi_pct") / 100.0)).cast("double").alias("expected_length"),
        F.when(F.col("non_first") > 0, F.col("ties") / F.col("non_first")).cast("double").alias("tie_share"),
    )


def convert_benchmark_instances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_dir: str | None = None
) -> DataFrame:
    """Each instance as men.list, women.list and config.txt lines; written per instance with ``out_dir``,
    which must not exist yet; rejected instances go to ``<out_dir>-rejected``."""
    # Saved, so that each file is judged once; a filter on the verdict would also move the judging
    # into the few tasks that read the files.
    judged = saved(I.judge_instances(load(spark, data_dir, files_dir)), "judged-instances")
    conv = I.convert_judged(judged)
    if out_dir:
        I.write_converted(conv, out_dir)
        rejected = judged.where(~F.col("format_ok")).select("instance_id", "reason")
        rejected.write.mode("errorifexists").parquet(f"{out_dir}-rejected")
    return conv


def match_benchmark_instances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_dir: str | None = None
) -> DataFrame:
    """Kiraly's matching of every valid instance: n, edges, size, rounds and verdict.

    A file in ``files_dir`` may be of any size: many tasks parse it.
    """
    if files_dir:
        lines = L.number_lines(spark, files_dir)
        judged = L.judge_lines(spark, files_dir, lines)
        e = L.read_entries(lines, judged)
    else:
        files = load(spark, data_dir)
        judged = I.judge_instances(files)
        e = I.read_instances(files)
    p = e.where(F.col("side") == "proposer").drop("side", "header")
    a = e.where(F.col("side") == "acceptor").drop("side", "header")
    edges = P.mutual_edges(p, a, KEYS)
    res = SV.solve(edges, SV.KIRALY, keys=KEYS)
    head = judged.where("valid").select("instance_id", "n")
    verdict = verify_solution(res.pairs, edges, KEYS, head.select("instance_id"))
    n_edges = edges.groupBy("instance_id").agg(F.count("*").alias("edges"))
    out = (
        head.join(n_edges, KEYS, "left")
        .join(verdict, KEYS, "left")
        .join(res.market_rounds, KEYS, "left")
        .select(
            "instance_id",
            "n",
            F.coalesce(F.col("edges"), F.lit(0)).cast("bigint").alias("edges"),
            F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("matching_size"),
            F.coalesce(F.col("rounds"), F.lit(0)).cast("bigint").alias("rounds"),
            F.coalesce(F.col("verdict"), F.lit(False)).alias("verified"),
        )
    )
    if out_dir:
        write_matching(res.pairs, f"{out_dir}/pairs", KEYS)
        judged.where("NOT valid").select("instance_id", "reason").write.mode("errorifexists").parquet(f"{out_dir}/rejected")
    return out


def import_and_match_instances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, files_dir: str | None = None
) -> DataFrame:
    """Pairs of every instance, matched from its written list files as any list-file market.

    Writes the list files, rejected instances, rejected lines, verdicts (with size,
    rounds and solve time) and pairs under ``out_dir``, by default a fresh work folder. A malformed
    line takes only its owner out.
    """
    out_dir = out_dir or new_work_dir(spark, "import-instances")
    convert_benchmark_instances(spark, data_dir, f"{out_dir}/instances", files_dir)
    result = run_list_files(spark, I.read_converted(spark, f"{out_dir}/instances"), out_dir=f"{out_dir}/matching")
    return result["pairs"].withColumnRenamed("market_id", "instance_id")
