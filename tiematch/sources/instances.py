"""Benchmark instance files: one file per market, ids given by line order.

A file holds a header line (``n``, then optionally the drop and tie settings in
percent), then ``n`` proposer lines and ``n`` acceptor lines without ids. Lines
are split at LF, a trailing CR is dropped, white space is trimmed and empty lines
are ignored. Each file is one row (``path, content``), judged whole: an instance
with a bad header, another line count or a malformed list line is rejected with
a reason and yields no entries. Files are independent, so the work spreads across
files; ``instance_lines`` reads files that are too large for one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiematch.functions.text import WS_CLASS, digits_value, split_tokens, token_is_valid
from tiematch.sources.tokens import entries_from_tokens

INSTANCE_KEYS = ["instance_id", "header", "side", "owner_id"]


def read_instance_files(spark: SparkSession, folder: str) -> DataFrame:
    """The text files of a folder as (path, content) rows, one per file."""
    df = spark.read.text(folder, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def clean_line(line: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(line, "\r$", ""), f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def line_is_valid(line: Column) -> Column:
    toks = split_tokens(line)
    ok = F.forall(toks, token_is_valid) & ~F.coalesce(F.try_element_at(toks, F.lit(1)).startswith("-"), F.lit(False))
    return F.coalesce(ok, F.lit(False))


def with_verdict(judged: DataFrame, bad_line: Column) -> DataFrame:
    """Add n, pi_pct, pt_pct, reason, valid and format_ok to rows with ``header`` and ``body_lines``."""
    tokens = split_tokens(F.col("header"))
    number = lambda i: digits_value(F.try_element_at(tokens, F.lit(i)))
    judged = judged.withColumns({"n": F.when(number(1) >= 1, number(1)), "pi_pct": number(2), "pt_pct": number(3)})
    reason = (
        F.when(F.col("n").isNull(), F.lit("header"))
        .when(F.expr("body_lines % 2 <> 0 OR body_lines div 2 <> n"), F.lit("line_count"))
        .when(bad_line, F.lit("bad_line"))
    )
    judged = judged.withColumn("reason", reason)
    return judged.withColumn("valid", F.col("reason").isNull()).withColumn(
        "format_ok", F.col("reason").isNull() | (F.col("reason") == "bad_line")
    )


def judge_instances(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """One row per file: instance_id, header, n, pi_pct, pt_pct, body (array of lines),
    body_lines, format_ok (header and line count), valid and reason."""
    lines = F.filter(F.transform(F.split(F.col(content_col), "\n"), clean_line), lambda x: x != F.lit(""))
    # Few bytes hold much work, so the number of tasks is set here.
    files = files.repartition(4 * files.sparkSession.sparkContext.defaultParallelism, path_col)
    j = files.select(F.col(path_col).alias("instance_id"), lines.alias("lines"))
    j = j.select(
        "instance_id",
        F.try_element_at("lines", F.lit(1)).alias("header"),
        F.when(F.size("lines") >= 1, F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))))
        .otherwise(F.array().cast("array<string>"))
        .alias("body"),
    )
    j = j.withColumn("body_lines", F.size("body").cast("bigint"))
    return with_verdict(j, F.exists("body", lambda x: ~line_is_valid(x)))


def instance_headers(files: DataFrame) -> DataFrame:
    """instance_id, n, pi_pct, pt_pct, body_lines, valid, reason."""
    return judge_instances(files).select(
        "instance_id", "n", "pi_pct", "pt_pct", "body_lines", "valid", "reason"
    )


def rejected_instances(files: DataFrame) -> DataFrame:
    """instance_id and reason of every rejected file."""
    return judge_instances(files).where(~F.col("valid")).select("instance_id", "reason")


def owner_lists(lines: DataFrame) -> DataFrame:
    """Side, owner and tokens of body lines, given as instance_id, header, n, ``i`` (from 0) and ``line``."""
    return lines.select(
        "instance_id",
        "header",
        F.when(F.col("i") < F.col("n"), F.lit("proposer")).otherwise(F.lit("acceptor")).alias("side"),
        (F.when(F.col("i") < F.col("n"), F.col("i")).otherwise(F.col("i") - F.col("n")) + 1)
        .cast("bigint")
        .alias("owner_id"),
        split_tokens(F.col("line")).alias("tokens"),
    )


def read_instances(files: DataFrame) -> DataFrame:
    """Entries of valid instances: instance_id, header, side, owner_id, candidate_id, rank, pos."""
    j = judge_instances(files).where("valid")
    ex = j.select("instance_id", "header", "n", F.posexplode("body").alias("i", "line"))
    # The lists of one large file are taken apart by many tasks.
    ex = ex.repartition(4 * files.sparkSession.sparkContext.defaultParallelism, "instance_id", "i")
    return entries_from_tokens(owner_lists(ex), INSTANCE_KEYS)


def convert_instances(files: DataFrame) -> DataFrame:
    """The lines of :func:`convert_judged` for files that are not judged yet."""
    return convert_judged(judge_instances(files))


def convert_judged(judged: DataFrame) -> DataFrame:
    """Lines of the three files per instance: instance_id, file, line_no, line.

    ``config.txt`` holds the header; line i of ``men.list`` is ``i: `` and the i-th
    list line, line i of ``women.list`` the same for list line n+i. Tokens are
    copied as text. Instances with a bad header or line count give no rows.
    """
    j = judged.where("format_ok")
    cfg = j.select(
        "instance_id", F.lit("config.txt").alias("file"), F.lit(1).cast("bigint").alias("line_no"), F.col("header").alias("line")
    )
    ex = j.select("instance_id", "n", F.posexplode("body").alias("i", "text"))
    men = F.col("i") < F.col("n")
    idx = F.when(men, F.col("i")).otherwise(F.col("i") - F.col("n")) + 1
    body = ex.select(
        "instance_id",
        F.when(men, F.lit("men.list")).otherwise(F.lit("women.list")).alias("file"),
        idx.cast("bigint").alias("line_no"),
        F.concat(idx.cast("string"), F.lit(": "), F.col("text")).alias("line"),
    )
    return cfg.unionByName(body)


def read_converted(spark: SparkSession, folder: str) -> DataFrame:
    """List lines of a folder written by :func:`write_converted`, each instance as one market."""
    lines = spark.read.schema("value STRING, instance_id STRING, file STRING").text(folder)
    return lines.where(F.col("file") != "config.txt").select(
        F.col("instance_id").alias("market_id"),
        F.regexp_extract("file", "^[a-z]+", 0).alias("side"),
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        F.col("value").alias("line"),
    )


def write_converted(converted: DataFrame, out_dir: str) -> None:
    """Write converted files as ``<out>/instance_id=<path>/file=<name>/part-*.txt``, one
    text file per instance and file with lines in order. Refuses an existing ``out_dir``."""
    (
        converted.repartition("instance_id", "file")
        .sortWithinPartitions("instance_id", "file", "line_no")
        .select("line", "instance_id", "file")
        .write.mode("errorifexists")
        .partitionBy("instance_id", "file")
        .text(out_dir)
    )
