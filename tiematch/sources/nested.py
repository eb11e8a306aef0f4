"""Nested preference lists: ``market_id, side, owner_id, prefs ARRAY<STRUCT<rank, candidate_id>>``.

Rows with NULL ``prefs`` carry no list. Identical repeated rows count once; an
owner given two or more different lists is set aside (reported, not guessed at).
Surviving lists are normalised by :func:`tiematch.operators.prefs.from_lists`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiematch.operators.prefs import from_lists

OWNER = ["market_id", "side", "owner_id"]


def _with_versions(lists: DataFrame) -> DataFrame:
    present = lists.where(F.col("prefs").isNotNull()).select(*OWNER, "prefs")
    owner = Window.partitionBy(*OWNER)
    # Whole arrays are compared through a canonical JSON text, order and NULLs included.
    text = F.to_json(F.col("prefs"))
    return present.withColumn("v", text).withColumn(
        "lo", F.min("v").over(owner)
    ).withColumn("hi", F.max("v").over(owner))


def conflicting_lists(lists: DataFrame) -> DataFrame:
    """Owners given two or more distinct lists: market_id, side, owner_id, versions, rows."""
    present = lists.where(F.col("prefs").isNotNull()).select(
        *OWNER, F.to_json(F.col("prefs")).alias("v")
    )
    return (
        present.groupBy(*OWNER)
        .agg(F.count_distinct("v").alias("versions"), F.count("*").alias("rows"))
        .where(F.col("versions") >= 2)
    )


def lists_to_prefs(lists: DataFrame) -> DataFrame:
    """Flatten nested lists into ranked entries, setting conflicting owners aside."""
    v = _with_versions(lists)
    single = v.where(F.col("lo") == F.col("hi"))
    one = Window.partitionBy(*OWNER).orderBy("v")
    single = single.withColumn("k", F.row_number().over(one)).where(F.col("k") == 1)
    return from_lists(single.select(*OWNER, "prefs"), ["market_id", "side"])
