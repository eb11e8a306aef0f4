"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix and encode it.

``STAGES`` lists the stages in order. Each takes the documents that the stage before
kept and the folder of the other tables; all but the last return documents, with all
columns that came in, whatever their names.

Rows with the same ``doc_id`` are one document from the second stage on; rows without one
leave there, as nothing could refer to them. NULL and empty texts fail the quality rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiematch.llm import decontaminate, mixing, quality_rules, simhash, token_files
from tiematch.llm.tables import save, word_count
from tiematch.session import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, from sources that do."""
    rows = docs.select("source", "text", F.struct("*").alias("document"))
    return quality_rules.judge(rows, ["document"]).where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    firsts = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Whole documents in the target shares of their sources, as often as the mix takes them."""
    sized = save(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    taken = mixing.mix(sized, whole_documents=True).where("taken > 0")
    times = taken.select("doc_id", F.explode(F.expr("sequence(1, taken div size)"))).select("doc_id")
    return docs.join(times, "doc_id").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mix, and each document's place in them."""
    return token_files.encode_and_check(docs, token_files.default_tokenizer())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, saving the result of each."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
