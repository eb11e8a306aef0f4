"""Streaming versions of the list reader, score ranking, instance reader and claim audit.

Each job reads its input with Structured Streaming (any order, any batching),
keeps its output current in a folder of Parquet tables, and survives restarts:
progress lives in the job's checkpoint folder. After all input has arrived the
output equals the batch job over the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiematch.plans import claims as CL
from tiematch.sources import instances as I
from tiematch.sources import list_files as L
from tiematch.sources import scores as S
from tiematch.streaming.incremental import AppendPerBatch, IncrementalTable

INSTANCE_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("instance_id", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("owner_id", T.LongType()),
        T.StructField("candidate_id", T.LongType()),
        T.StructField("rank", T.LongType()),
        T.StructField("pos", T.LongType()),
    ]
)
REJECTED_SCHEMA = "instance_id string, reason string"
ENTRY_COLS = ["market_id", "side", "owner_id", "candidate_id", "rank", "pos"]
RANKED_COLS = ["market_id", "side", "owner_id", "candidate_id", "score", "rank", "pos"]
VERDICT_COLS = ["claim_id", "market_id", "pairs", "invalid", "blocking", "valid", "stable", "verdict"]


def table_stream(spark: SparkSession, folder: str, table: str, schema=None, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table: files or folders named ``<folder>/<table>*.parquet``."""
    if schema is None:
        schema = spark.read.parquet(f"{folder}/{table}.parquet").schema
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(f"{folder}/{table}*.parquet")


def pref_lines_job(root: str) -> IncrementalTable:
    """Parsed entries and quarantine of list lines, recomputed per touched file."""
    return IncrementalTable(
        root,
        ["market_id", "side"],
        {"entries": L.read_pref_lines, "quarantine": L.quarantine_pref_lines},
    )


def scores_job(root: str, buckets: int = 64) -> IncrementalTable:
    """Ranked lists from scored rows, recomputed per touched bucket of owners.

    Buckets span all markets, so that the number of folders does not grow with that of markets.
    """
    return IncrementalTable(root, [], {"ranked": S.rank_scores}, bucket_by=S.OWNER, buckets=buckets)


def instances_job(root: str) -> AppendPerBatch:
    """Entries and rejections of instance files, each file judged once."""
    return AppendPerBatch(root, {"entries": I.read_instances, "rejected": I.rejected_instances})


def claims_job(root: str, entries: DataFrame, buckets: int = 4) -> IncrementalTable:
    """Claim verdicts, recomputed per touched claim bucket against fixed parsed lists."""
    return IncrementalTable(
        root, [], {"verdicts": lambda raw: CL.audit_claims(raw, entries)}, bucket_by=["claim_id"], buckets=buckets
    )


def stream_pref_lines(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the list-line stream over ``list_lines`` and return the current entries."""
    from tiematch.session import new_work_dir

    job = pref_lines_job(root or new_work_dir(spark, "stream-pref-lines"))
    job.run(table_stream(spark, data_dir, "list_lines"))
    return job.read(spark, "entries").select(*ENTRY_COLS)


def stream_scores_to_prefs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the score stream over ``pref_scores`` and return the current ranked lists."""
    from tiematch.session import new_work_dir

    job = scores_job(root or new_work_dir(spark, "stream-scores"))
    job.run(table_stream(spark, data_dir, "pref_scores"))
    return job.read(spark, "ranked").select(*RANKED_COLS)


def stream_instance_files(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the instance-file stream over ``instance_files`` and return the entries so far."""
    from tiematch.session import new_work_dir

    job = instances_job(root or new_work_dir(spark, "stream-instances"))
    job.run(table_stream(spark, data_dir, "instance_files"))
    return job.read(spark, "entries", INSTANCE_ENTRY_SCHEMA)


def parsed_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Saved list entries, to be joined by sorting. Files of entries are many times smaller than the entries
    in memory, so by their size Spark would collect whole lists on the driver to broadcast them."""
    return spark.read.parquet(folder).hint("merge")


def stream_claim_audits(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the claim stream over ``claimed_pairs`` against fixed list files; return verdicts."""
    from tiematch.session import new_work_dir, read_table

    root = root or new_work_dir(spark, "stream-claims")
    parsed_dir = f"{root}/lists"
    L.read_pref_lines(read_table(spark, data_dir, "list_lines")).write.mode("overwrite").parquet(parsed_dir)
    job = claims_job(root, parsed_lists(spark, parsed_dir))
    job.run(table_stream(spark, data_dir, "claimed_pairs"))
    return job.read(spark, "verdicts").select(*VERDICT_COLS)


def instance_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Whole text files landing in ``folder`` as a stream of (path, content) rows."""
    df = spark.readStream.format("text").option("wholetext", True).load(folder)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))
