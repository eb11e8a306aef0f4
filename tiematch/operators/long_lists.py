"""Ranks in lists of any length.

A popular participant may be named by a third of all others, and a window over its
list would be one task. Here all entries are cut into ranges of about equal size, in
the order of owner, value and candidate. Each piece of a list is numbered on its own,
then moved on by the lengths of the pieces before it. Ranges are saved once, so that a
repeated task finds the same pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiematch.session import new_work_dir

# Entries of one list that one task may sort, spilling to disk.
LONG_LIST = 5_000_000
# Entries in a task with many lists.
TASK_ENTRIES = 500_000


def has_long_list(longest: int, limit: int = LONG_LIST) -> bool:
    """Whether the longest list is too long for one task."""
    return longest > limit


def gather_lists(rows: DataFrame, owner: list[str]) -> tuple[DataFrame, bool]:
    """``rows`` with those of each owner in one task, and whether some list is too long for that; if so, no row moves.

    The number of tasks follows that of the rows, so that the memory of a task does not grow with the table.
    """
    sizes = rows.groupBy(*owner).count().agg(F.max("count").alias("longest"), F.sum("count").alias("entries")).first()
    if has_long_list(sizes["longest"] or 0):
        return rows, True
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, (sizes["entries"] or 0) // TASK_ENTRIES + 1)
    return rows.repartition(tasks, *owner), False


def rank_in_windows(rows: DataFrame, owner: list[str], value: str, descending: bool = False) -> DataFrame:
    """``rows`` with ``rank``, the dense rank by ``value``, and ``pos``, the row number by ``value`` and candidate."""
    by = F.desc(value) if descending else F.asc(value)
    lists = Window.partitionBy(*owner)
    return rows.select(
        "*",
        F.dense_rank().over(lists.orderBy(by)).cast("bigint").alias("rank"),
        F.row_number().over(lists.orderBy(by, "candidate_id")).cast("bigint").alias("pos"),
    )


def rank_in_pieces(rows: DataFrame, owner: list[str], value: str, descending: bool = False) -> DataFrame:
    """The same result as :func:`rank_in_windows`, with no list in one task."""
    spark = rows.sparkSession
    by = F.desc(value) if descending else F.asc(value)
    cut = rows.repartitionByRange(*owner, by, "candidate_id").withColumn("piece", F.spark_partition_id())
    path = new_work_dir(spark, "list-pieces")
    cut.write.parquet(path)
    piece = [*owner, "piece"]
    numbered = rank_in_windows(spark.read.schema(cut.schema).parquet(path), piece, value, descending)
    ends = numbered.groupBy(*piece).agg(
        F.max("pos").alias("entries"),
        F.max("rank").alias("ranks"),
        F.min_by(F.struct(value), "pos").alias("first"),
        F.max_by(F.struct(value), "pos").alias("last"),
    )
    along = Window.partitionBy(*owner).orderBy("piece")
    # A tie that runs across a cut is one rank, counted in both pieces.
    ends = ends.withColumn("shared", F.coalesce(F.col("first") == F.lag("last").over(along), F.lit(False)).cast("int"))
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moves = ends.select(
        *piece,
        (F.sum("entries").over(so_far) - F.col("entries")).alias("pos_before"),
        (F.sum(F.col("ranks") - F.col("shared")).over(so_far) - F.col("ranks")).alias("ranks_before"),
    )
    moved = numbered.join(moves, piece)
    return moved.select(
        *rows.columns, (F.col("rank") + F.col("ranks_before")).alias("rank"), (F.col("pos") + F.col("pos_before")).alias("pos")
    )


def rank_lists(rows: DataFrame, owner: list[str], value: str, descending: bool = False, long: bool | None = None) -> DataFrame:
    """``rank`` and ``pos`` of every row in its owner's list, by windows unless a list is too long for one task.

    ``long`` tells so for rows that :func:`gather_lists` has brought together.
    """
    if long is None:
        rows, long = gather_lists(rows, owner)
    return (rank_in_pieces if long else rank_in_windows)(rows, owner, value, descending)
