"""Mix sources of documents to target shares of words.

Sources get weights in turn and share the words of the whole corpus by weight. A
source gives at most ``MAX_EPOCHS`` times its own words; what it can't give is shared
among the others by weight. Within a source, documents come in a random but
repeatable order; whole passes over the source are taken first, then the
documents up to the exact rest of the budget.

NULL texts have no words and are never taken; a NULL source is a source of its
own, after all others; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiematch.llm.tables import running_total, save, word_count
from tiematch.session import read_table

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source: ``source_size`` and ``target`` words, from documents with ``source`` and ``size``.

    The common level (words per unit of weight) rises until the words that capped
    sources leave over are given out; each step needs two sums from Spark.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("last", F.col("source").isNull()).withColumn("one", F.lit(1))
    ranked = running_total(sources, ["last", "source"], "one", "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = save(ranked.withColumn("weight", weight).withColumn("cap", max_epochs * F.col("source_size")), "sources")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = F.col("cap") <= level * F.col("weight")
        s = ranked.agg(F.sum(F.when(full, F.col("cap"))).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        new = (total - (s["given"] or 0)) / s["open"] if s["open"] else level
        if new <= level * (1 + 1e-12):
            break
        level = new
    target = F.least(F.col("cap").cast("double"), F.lit(level) * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def mix(sized: DataFrame, whole_documents: bool = False) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to documents with ``doc_id``, ``source`` and ``size``.

    ``taken`` counts words, repeats included. With ``whole_documents`` the last
    document of a source is taken whole or not at all, whichever is nearer.
    """
    targets = source_targets(sized.select("source", "size"))
    keyed = sized.withColumns({"_last": F.col("source").isNull(), "_key": F.xxhash64(F.lit("mix"), "doc_id")})
    placed = running_total(keyed, ["_last", "source", "_key", "doc_id", "size"], "size", "_before")
    starts = placed.groupBy("source").agg(F.min("_before").alias("_start"))
    per = targets.join(starts, targets["source"].eqNullSafe(starts["source"])).select(
        targets["source"].alias("_source"), "source_size", "target", "_start"
    )
    rows = placed.join(per, F.col("source").eqNullSafe(F.col("_source")))
    budget = F.round("target").cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size") - (F.col("_before") - F.col("_start"))
    part = F.greatest(F.lit(0), F.least(rest, "size"))
    if whole_documents:
        part = F.when(2 * part >= F.col("size"), F.col("size")).otherwise(0)
    return rows.withColumn("taken", (passes * F.col("size") + part).cast("bigint")).drop(
        "_last", "_key", "_before", "_start", "_source"
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    sized = save(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return mix(sized).select("doc_id", "size", "source_size", "target", "taken")
