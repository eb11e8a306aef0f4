"""One entry point for matching a market end to end.

``run_matching`` takes either an input folder of list files or generation
settings, solves, verifies, reports size, rounds and solve time per market, and
writes the pairs as ``(proposer,acceptor)`` text lines when an output folder is
given.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiematch.operators import solvers as SV
from tiematch.plans import generated, list_files
from tiematch.sources.list_files import read_list_files


def read_market_folder(spark: SparkSession, folder: str, market_id: int = 1) -> DataFrame:
    """Read the ``men.list`` and ``women.list`` of a folder as one market of ``list_lines``.

    Each may be a file or a folder of part files, also named ``file=men.list`` as the
    instance converter writes it.
    """
    df = spark.read.schema("value STRING").option("recursiveFileLookup", True).text(folder)
    side = F.regexp_extract("_metadata.file_path", r"/(?:file(?:=|%3D))?(men|women)\.list(?:/[^/]*)?$", 1)
    return df.select("value", side.alias("side"), "_metadata").where("side <> ''").select(
        F.lit(market_id).cast("bigint").alias("market_id"),
        "side",
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        F.col("value").alias("line"),
    )


def run_matching(
    spark: SparkSession,
    in_dir: str | None = None,
    out_dir: str | None = None,
    n: int = 100,
    pi: float = 0.8,
    pt: float = 0.2,
    seed: int | None = None,
    algorithm: str = SV.KIRALY,
    num_partitions: int | None = None,
    layout: str = "folder",
) -> dict:
    """Match list files from ``in_dir`` (``layout`` 'folder': men.list and women.list;
    'partitioned': market_id=/side= folders), or a generated market of ``n`` a side
    with drop chance ``pi`` and tie chance ``pt`` when ``in_dir`` is None. Without a
    ``seed``, every call draws another market.

    Returns a dict with ``pairs``, ``verdict`` (per market: pairs, defects,
    blocking pairs, verdict, rounds) and ``solve_seconds``.
    """
    if in_dir is not None:
        lines = read_market_folder(spark, in_dir) if layout == "folder" else read_list_files(spark, in_dir)
        return list_files.run_list_files(spark, lines, algorithm, out_dir, num_partitions)
    request = spark.range(1).select(
        F.lit(1).cast("bigint").alias("request_id"),
        F.lit(n).cast("bigint").alias("n"),
        F.lit(pi).cast("double").alias("pi"),
        F.lit(pt).cast("double").alias("pt"),
        F.lit(random.getrandbits(31) if seed is None else seed).cast("bigint").alias("seed"),
        F.lit(True).alias("non_empty"),
        F.lit(dt.datetime.now(dt.timezone.utc)).alias("requested_at"),
    )
    return generated.run_generated(spark, request, out_dir, num_partitions, algorithm)
