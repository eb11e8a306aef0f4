"""Turn token arrays (one row per list) into ranked preference entries.

Shared by the list-file reader and the benchmark-instance reader. Rank is the
running count of non-negative tokens, so a negative token ties with the entry
before it; a repeated candidate keeps only its first mention; ``pos`` numbers the
kept entries 1..k. An empty list keeps its owner as one row whose candidate,
rank and pos are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiematch.functions.text import token_is_negative, token_value


def token_rows(lists: DataFrame, keys: Sequence[str], tokens: str = "tokens") -> DataFrame:
    """One row per token of each list, with ``idx``, ``candidate_id``, ``rank`` and ``first``.

    ``keys`` identify one list (for example market, side and owner). Every token
    must already be valid. ``first`` is true for the first mention of a candidate.
    Lists without tokens give one row with NULL ``idx``.
    """
    keys = list(keys)
    t = lists.select(*keys, F.posexplode_outer(tokens).alias("idx", "tok"))
    running = (
        Window.partitionBy(*keys)
        .orderBy("idx")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    same_cand = Window.partitionBy(*keys, "candidate_id")
    t = t.withColumn("candidate_id", token_value(F.col("tok")))
    t = t.withColumn(
        "rank",
        F.when(
            F.col("tok").isNotNull(),
            F.sum(F.when(token_is_negative(F.col("tok")), 0).otherwise(1)).over(running),
        ).cast("bigint"),
    )
    t = t.withColumn(
        "first",
        F.col("tok").isNull() | (F.col("idx") == F.min("idx").over(same_cand)),
    )
    return t.drop("tok")


def entries_from_tokens(
    lists: DataFrame, keys: Sequence[str], tokens: str = "tokens"
) -> DataFrame:
    """Ranked entries ``keys..., candidate_id, rank, pos`` from valid token arrays."""
    keys = list(keys)
    t = token_rows(lists, keys, tokens).where("first")
    by_idx = Window.partitionBy(*keys).orderBy("idx")
    return t.select(
        *keys,
        "candidate_id",
        "rank",
        F.when(F.col("idx").isNotNull(), F.row_number().over(by_idx))
        .cast("bigint")
        .alias("pos"),
    )
