"""Preference-list files: one text line per participant, ``<owner>: <tok> <tok> ...``.

A file is identified by ``(market_id, side)``; side ``men`` holds the proposers'
lists and ``women`` the acceptors'. Lines are judged one by one; a line that is
malformed, or whose owner appears on another well-formed line of the same file,
is rejected with a reason instead of failing the whole job, so bad input can be
fixed at its source while the rest of the market is still usable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiematch.functions.text import all_tokens_valid, is_blank, parse_owner, split_tokens
from tiematch.sources.tokens import entries_from_tokens, token_rows

LIST_LINE_SCHEMA = T.StructType(
    [
        T.StructField("market_id", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

FILE_KEYS = ["market_id", "side"]
LIST_KEYS = ["market_id", "side", "owner_id"]
OWN_LINE = [*LIST_KEYS, "alone"]

# Characters of list lines whose entries one task ranks: a line takes a hundred times its length once it is split.
TASK_TEXT = 2_000_000

REASONS = ("colon", "owner", "token", "leading_tie", "repeated_owner")


def judge_lines(list_lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Every non-blank line with its parsed owner, tokens and rejection ``reason``.

    ``reason`` is NULL for accepted lines, otherwise the first rule that fails:
    colon, owner, token, leading_tie, repeated_owner. Rows that repeat a
    ``(market_id, side, line_no)`` are copies of one line and count once.
    The lines of an owner are brought together once, as text, in ``tasks`` tasks; what follows by
    OWN_LINE moves no more rows. Columns: market_id, side, line_no, line, owner_id, alone, tokens, reason, copy_no.
    """
    lines = list_lines.select(*FILE_KEYS, "line_no", "line").where(~is_blank(F.col("line")))
    parts = F.split(F.col("line"), ":", -1)
    n_colon = F.size(parts) - 1
    lines = lines.withColumn("owner_id", F.when(n_colon == 1, parse_owner(parts[0])))
    # Lines without an owner are kept apart by number, so that they don't meet in one task.
    lines = lines.withColumn("alone", F.when(F.col("owner_id").isNull(), F.col("line_no")))
    lines = lines.repartition(*([tasks] if tasks else []), *OWN_LINE)
    lines = lines.select(
        *FILE_KEYS,
        "line_no",
        "line",
        "owner_id",
        "alone",
        F.when(n_colon == 1, split_tokens(parts[1])).alias("tokens"),
        n_colon.alias("n_colon"),
    )
    shape = (
        F.when(F.col("n_colon") != 1, F.lit("colon"))
        .when(F.col("owner_id").isNull(), F.lit("owner"))
        .when(~all_tokens_valid(F.col("tokens")), F.lit("token"))
        .when(
            (F.size("tokens") > 0) & F.col("tokens")[0].startswith("-"), F.lit("leading_tie")
        )
    )
    lines = lines.withColumn("reason", shape)
    # An owner on two or more distinct well-formed lines of one file loses all of them.
    same_owner = Window.partitionBy(*OWN_LINE)
    ok_line = F.when(F.col("reason").isNull(), F.col("line_no"))
    repeated = F.min(ok_line).over(same_owner) != F.max(ok_line).over(same_owner)
    lines = lines.withColumn(
        "reason",
        F.when(F.col("reason").isNull() & repeated, F.lit("repeated_owner")).otherwise(
            F.col("reason")
        ),
    )
    copies = Window.partitionBy(*OWN_LINE, "line_no").orderBy("line")
    lines = lines.withColumn("copy_no", F.row_number().over(copies))
    return lines.drop("n_colon")


def accepted_lists(list_lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per accepted line: market_id, side, owner_id, alone (always NULL), tokens."""
    j = judge_lines(list_lines, tasks)
    return j.where(F.col("reason").isNull() & (F.col("copy_no") == 1)).select(*OWN_LINE, "tokens")


def read_pref_lines(list_lines: DataFrame) -> DataFrame:
    """Parse list lines into entries: market_id, side, owner_id, candidate_id, rank, pos.

    Owners with an empty accepted line keep one row with NULL candidate, rank and pos. The number of
    tasks follows the text, so that the memory of a task does not grow with the table.
    """
    text = list_lines.agg(F.sum(F.length("line"))).first()[0] or 0
    tasks = max(list_lines.sparkSession.sparkContext.defaultParallelism, text // TASK_TEXT + 1)
    return entries_from_tokens(accepted_lists(list_lines, tasks), OWN_LINE).drop("alone")


def quarantine_pref_lines(list_lines: DataFrame) -> DataFrame:
    """Rejected lines: market_id, side, line_no, line (unchanged) and reason."""
    j = judge_lines(list_lines)
    return j.where(F.col("reason").isNotNull() & (F.col("copy_no") == 1)).select(
        *FILE_KEYS, "line_no", "line", "reason"
    )


def repeated_candidates(list_lines: DataFrame) -> DataFrame:
    """Candidates named twice or more on one accepted line, with the rank kept for them."""
    t = token_rows(accepted_lists(list_lines), LIST_KEYS).where(F.col("idx").isNotNull())
    return t.groupBy(*LIST_KEYS, "candidate_id").agg(
        F.count("*").alias("occurrences"),
        F.min_by("rank", "idx").alias("kept_rank"),
    ).where(F.col("occurrences") >= 2)


def read_list_files(spark, root: str) -> DataFrame:
    """Read list files laid out as ``<root>/market_id=<m>/side=<s>/*.txt`` into ``list_lines``.

    Files are read line by line in parallel with a fixed schema; the market and
    side come from the folder names. ``line_no`` is a unique id per physical line
    (ascending within a file), which is all that repeated-owner detection and
    the quarantine report need.
    """
    df = spark.read.schema("value STRING, market_id BIGINT, side STRING").text(root)
    return df.select(
        "market_id",
        "side",
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        F.col("value").alias("line"),
    )
