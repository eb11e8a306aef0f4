"""Quality rules for documents, with a verdict per source host.

A document fails on its own when it is short or mostly repeats itself. Failures
are then counted per source; a source's failure rate is shrunk towards the rate
of all sources with a beta prior fitted to them, so that a source with few
documents is not condemned by chance. Sources that fail far more often than not
lose their other documents too.

Only built-in expressions are used. NULL texts count as empty (and fail); a NULL
source is a source of its own; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiematch.llm.tables import save, words_of
from tiematch.session import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.8
SYMBOLS = "#*$%&|<>"

METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def _repeated_positions(hashes: str) -> Column:
    """Positions of the windows whose hash occurs at least twice, from equal neighbours in sorted order."""
    same = f"(x.h = get({hashes}, i - 1).h OR x.h = get({hashes}, i + 1).h)"
    return F.expr(f"transform(filter({hashes}, (x, i) -> coalesce({same}, false)), x -> x.i)")


def rule_metrics(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Per document: the ``carry`` columns, ``source`` and the rule metrics.

    ``n_repeat_words`` counts the words that lie in a three-word window found at
    least twice in the text. Windows are compared by a 64-bit hash inside each
    row, so nothing is shuffled.
    """
    carry = ["doc_id"] if carry is None else carry
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    kept = [c for c in carry if c != "source"]
    rows = docs.select(
        F.struct(*kept).alias("row"), "source", text.alias("t"), words_of(F.col("text")).alias("w"), lines.alias("l")
    )
    rows = rows.select(
        "row",
        "source",
        F.size("w").cast("bigint").alias("n_words"),
        F.length(F.array_join("w", "")).cast("bigint").alias("word_chars"),
        (F.length("t") - F.length(F.translate("t", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size("l") - F.size(F.array_distinct("l"))).cast("bigint").alias("n_dup_lines"),
        F.expr(
            "slice(transform(w, (x, i) -> xxhash64(x, get(w, i + 1), get(w, i + 2))), 1, greatest(size(w) - 2, 0))"
        ).alias("h"),
    )
    # Sorting is only needed where some window repeats.
    repeats = F.size(F.array_distinct("h")) < F.size("h")
    rows = rows.withColumn("s", F.when(repeats, F.expr("sort_array(transform(h, (x, i) -> struct(x AS h, i AS i)))")))
    rows = rows.withColumn("p", _repeated_positions("s"))
    covered = F.size(F.array_distinct(F.flatten(F.expr("transform(p, i -> array(i, i + 1, i + 2))"))))
    rows = rows.withColumn("n_repeat_words", F.when(F.col("p").isNull(), 0).otherwise(covered).cast("bigint"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return rows.select("row.*", "source", *METRICS[:-1], failed.alias("base_failed"))


def host_verdicts(metrics: DataFrame) -> DataFrame:
    """Per source: documents, failures, the shrunk failure rate and ``host_ok``.

    The beta prior's strength comes from the variance of the sources' rates
    (method of moments); without any spread, one pseudo-document is used.
    """
    hosts = metrics.groupBy("source").agg(F.count("*").alias("n"), F.count_if("base_failed").alias("fails"))
    rate = F.col("fails") / F.col("n")
    m = hosts.agg((F.sum("fails") / F.sum("n")).alias("mean"), F.var_samp(rate).alias("var")).first()
    mean = m["mean"] or 0.0
    strength = max(1.0, mean * (1 - mean) / m["var"] - 1) if m["var"] else 1.0
    shrunk = (F.col("fails") + mean * strength) / (F.col("n") + strength)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_ok", shrunk <= MAX_HOST_FAILURE_RATE)


def judge(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """``carry`` columns, rule metrics and ``kept`` for every document."""
    metrics = save(rule_metrics(docs, carry), "quality-rules")
    # Saved, so that Spark knows how small the verdicts are when it plans the join.
    hosts = save(host_verdicts(metrics).select(F.col("source").alias("_host"), "host_ok"), "host-verdicts")
    judged = metrics.join(hosts, F.col("source").eqNullSafe(F.col("_host")), "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("host_ok")).drop("_host", "host_ok")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's rule metrics and whether it is kept."""
    return judge(read_table(spark, data_dir, "documents")).select("doc_id", *METRICS, "kept")
