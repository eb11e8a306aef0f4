"""Instance files of any size, read line by line.

Spark cuts a huge text file into splits, and no task knows how many lines stand
before its own. The lines of each split are counted, and the counts of the splits
before it number its lines, so that many tasks parse one market with the ids that
its line order gives. Verdicts, reasons and entries are those of the ``instances``
module, which takes each file as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiematch.session import new_work_dir
from tiematch.sources.instances import INSTANCE_KEYS, clean_line, line_is_valid, owner_lists, with_verdict
from tiematch.sources.tokens import entries_from_tokens


def number_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``instance_id`` (the file's path), ``line_no`` from 0 and ``line`` of all lines that aren't empty."""
    lines = spark.read.text(folder, lineSep="\n").select(
        F.col("_metadata.file_path").alias("instance_id"),
        F.col("_metadata.file_block_start").alias("split"),
        clean_line(F.col("value")).alias("line"),
    )
    # Ids grow by one along a split. They are saved, as another scan might cut the files elsewhere.
    path = new_work_dir(spark, "instance-lines")
    lines.where("line <> ''").withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    lines = spark.read.parquet(path)
    splits = lines.groupBy("instance_id", "split").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    so_far = Window.partitionBy("instance_id").orderBy("split").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    splits = splits.select("instance_id", "split", (F.sum("n").over(so_far) - F.col("n") - F.col("first")).alias("move"))
    return lines.join(splits, ["instance_id", "split"]).select(
        "instance_id", (F.col("id") + F.col("move")).alias("line_no"), "line"
    )


def judge_lines(spark: SparkSession, folder: str, lines: DataFrame) -> DataFrame:
    """One row per file of ``folder``: instance_id, header, n, pi_pct, pt_pct, body_lines, format_ok, valid and reason.

    ``lines`` are the folder's numbered lines. Files without any have a row too, but Spark skips those of zero bytes.
    """
    body = F.col("line_no") > 0
    found = lines.groupBy("instance_id").agg(
        F.max(F.when(~body, F.col("line"))).alias("header"),
        F.count_if(body).alias("body_lines"),
        F.bool_or(body & ~line_is_valid(F.col("line"))).alias("bad_line"),
    )
    files = spark.read.format("binaryFile").load(folder).select(F.col("_metadata.file_path").alias("instance_id"))
    judged = files.join(found, "instance_id", "left").fillna({"body_lines": 0, "bad_line": False})
    return with_verdict(judged, F.col("bad_line")).drop("bad_line")


def read_entries(lines: DataFrame, judged: DataFrame) -> DataFrame:
    """Entries of valid instances: instance_id, header, side, owner_id, candidate_id, rank, pos."""
    valid = judged.where("valid").select("instance_id", "header", "n")
    body = lines.where("line_no > 0").withColumn("i", F.col("line_no") - 1).join(valid, "instance_id")
    return entries_from_tokens(owner_lists(body), INSTANCE_KEYS)
