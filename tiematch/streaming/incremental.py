"""Keep a derived table current while its input arrives as a stream.

Structured Streaming reads the input; every micro-batch goes through
``foreachBatch``:

1. the batch's rows are appended to a *raw* table partitioned by the output's
   group key (``market_id`` plus a hash bucket of the finer key);
2. the groups the batch touched are recomputed from all of their raw rows with
   the same batch function that computes the full table (so the final result
   equals the batch job, whatever the order or batching of arrival);
3. those groups' partitions of the output table are replaced in place with a
   dynamic partition overwrite. Every touched partition also gets one marker
   row, so a group whose rows all disappear (an owner rejected by a later line)
   is still overwritten; readers drop the markers.

Progress is kept in the stream's checkpoint folder, so a restart resumes after
the last committed batch. A replayed batch only appends rows that are already
present, and every recompute treats repeated input rows as one, so replays do
not change the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LIVE = "_live"
BUCKET = "_bucket"
# Types of the partition columns used here; folder names carry them as text.
PARTITION_TYPES = {"market_id": "bigint", "side": "string", "claim_id": "bigint", BUCKET: "int"}


def bucket_of(cols: Sequence[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


class IncrementalTable:
    """Tables recomputed group by group from an append-only raw table.

    ``partition_by``: columns that partition the raw and output tables (for
    example ``market_id``); ``bucket_by``: finer columns hashed into ``buckets``
    extra partitions, so a touched group rewrites only a slice of its market.
    ``outputs`` maps a table name to a function turning raw rows of some
    partitions into that table's rows (which must carry the same columns).
    """

    def __init__(
        self,
        root: str,
        partition_by: Sequence[str],
        outputs: dict[str, Callable[[DataFrame], DataFrame]],
        bucket_by: Sequence[str] = (),
        buckets: int = 16,
    ):
        self.root = root.rstrip("/")
        self.partition_by = list(partition_by)
        self.bucket_by = list(bucket_by)
        self.buckets = buckets
        self.outputs = dict(outputs)

    @property
    def raw_path(self) -> str:
        return f"{self.root}/raw"

    def out_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.root}/_checkpoint"

    def _parts(self) -> list[str]:
        return self.partition_by + ([BUCKET] if self.bucket_by else [])

    def _tag(self, df: DataFrame) -> DataFrame:
        if self.bucket_by:
            return df.withColumn(BUCKET, bucket_of(self.bucket_by, self.buckets))
        return df

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = self._parts()
        tagged = self._tag(batch)
        # Rows of a partition are brought together, else every task writes a file to each of them.
        tagged.hint("rebalance", *parts).write.mode("append").partitionBy(*parts).parquet(self.raw_path)
        touched = tagged.select(*parts).distinct()
        raw = spark.read.schema(tagged.schema).parquet(self.raw_path)
        affected = raw.join(touched, parts, "left_semi").drop(BUCKET)
        for name, compute in self.outputs.items():
            result = self._tag(compute(affected)).withColumn(LIVE, F.lit(True))
            markers = touched
            for c in result.columns:
                if c not in parts:
                    markers = markers.withColumn(c, F.lit(None).cast(result.schema[c].dataType))
            markers = markers.withColumn(LIVE, F.lit(False)).select(*result.columns)
            (
                result.unionByName(markers)
                .hint("rebalance", *parts)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*parts)
                .parquet(self.out_path(name))
            )

    def run(self, stream: DataFrame, available_now: bool = True, processing_time: str | None = None):
        """Start the stream; with ``available_now`` it processes what is there and stops."""
        w = stream.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", self.checkpoint_path)
        if available_now:
            w = w.trigger(availableNow=True)
        elif processing_time:
            w = w.trigger(processingTime=processing_time)
        q = w.start()
        if available_now:
            q.awaitTermination()
        return q

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """The current table ``name``, markers and helper columns removed."""
        t = spark.read.option("basePath", self.out_path(name)).parquet(self.out_path(name))
        for c in self._parts():
            t = t.withColumn(c, F.col(c).cast(PARTITION_TYPES.get(c, "string")))
        return t.where(F.col(LIVE)).drop(LIVE, BUCKET)


class AppendPerBatch:
    """Rows derived from each batch alone, written once per batch id.

    For inputs whose items are judged independently (one file, one row), each
    batch's output goes to its own folder, overwritten if the batch is replayed,
    so every input is counted exactly once.
    """

    def __init__(self, root: str, outputs: dict[str, Callable[[DataFrame], DataFrame]]):
        self.root = root.rstrip("/")
        self.outputs = dict(outputs)

    @property
    def checkpoint_path(self) -> str:
        return f"{self.root}/_checkpoint"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        for name, compute in self.outputs.items():
            compute(batch).write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id:09d}")

    def run(self, stream: DataFrame, available_now: bool = True, processing_time: str | None = None):
        return IncrementalTable.run(self, stream, available_now, processing_time)

    def read(self, spark: SparkSession, name: str, schema) -> DataFrame:
        """All rows written so far for ``name`` (empty with ``schema`` before the first batch)."""
        try:
            return spark.read.schema(schema).parquet(f"{self.root}/{name}").drop("batch")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)
