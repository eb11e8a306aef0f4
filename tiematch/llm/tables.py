"""Saved intermediate tables, running totals over a sorted table, and word counting."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiematch.session import new_work_dir

# White space that separates words: space and the ASCII controls from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    This cuts the lineage, so that a lost executor repeats at most one step, and
    lets several later steps read a result that was computed once.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """The words of a text (runs of anything but white space); NULL has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words: the splits between words, less the empty ends; NULL has none."""
    t = F.coalesce(text, F.lit(""))
    ends = t.rlike(rf"^{SPACES}").cast("int") + t.rlike(rf"{SPACES}\z").cast("int")
    n = F.size(F.split(t, SPACES)) - ends
    return F.when(t.rlike(r"[^\x20\x09-\x0D]"), n).otherwise(0).cast("bigint")


def running_total(df: DataFrame, order: list[str], value: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over all rows before this one in ``order``.

    Rows are range-partitioned and sorted, each partition sums its own rows, and
    the partitions' totals (one row each) give every partition its base. No key
    has to fit into one task. ``order`` should be unique for a repeatable result.
    """

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = 0
        for b in batches:
            v = b.column(value).to_numpy(zero_copy_only=False).astype("int64")
            yield b.append_column(total, pa.array(v.cumsum() - v + base))
            base += int(v.sum())

    parts = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
    summed = save(parts.mapInArrow(within, parts.withColumn(total, F.lit(0).cast("bigint")).schema), "running-total")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = summed.groupBy("_part").agg(F.sum(value).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base")
    )
    return summed.join(bases, "_part").withColumn(total, F.col(total) + F.col("_base")).drop("_part", "_base")
