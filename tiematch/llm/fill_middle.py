"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two of its token borders, chosen by a hash of ``doc_id``, into prefix,
middle and suffix, and written with the middle last: ``<P>prefix<S>suffix<M>middle``, or
with the suffix first: ``<S>suffix<P>prefix<M>middle``. The rest stays plain.

The cut is one match of a regular expression made for the row: a counted group of tokens
for the prefix, another for the middle. Possessive quantifiers never go back, so a match
takes time in proportion to the text's length and no stack, and very long texts are safe.

NULL and empty texts stay plain, and so do texts that contain a marker. A NULL ``doc_id`` is hashed as an empty one; repeated rows give equal results;
an empty table gives an empty one; columns with other names are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiematch.session import read_table

TOKEN = "[A-Za-z]++|[^A-Za-z]"
MARKS = "<[PSM]>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four independent numbers below 2^32 for a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, i, 8), 16, 10).cast("bigint") for i in (1, 9, 17, 25)]


def cut(text: Column, first: Column, second: Column) -> Column:
    """The text's first ``first`` tokens, those up to token ``second``, and the rest, as an array.

    The text must not contain a marker, as markers stand between the parts for a moment.
    """
    tokens = lambda n: F.concat(F.lit(f"((?:{TOKEN}){{"), n.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"(?s)\A"), tokens(first), tokens(second - first), F.lit(r"(.*)\z"))
    return F.split(F.regexp_replace(text, pattern, F.lit("$1<M>$2<S>$3")), MARKS)


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` with ``n`` (tokens), ``form`` (plain, psm or spm), ``output``, ``prefix`` and ``middle``."""
    text = F.coalesce("text", F.lit(""))
    first, second, plain, order = draws(F.col("doc_id"), seed)
    kept = (text == "") | text.rlike(MARKS) | (plain % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(kept, "plain").when(order % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    counted = docs.withColumns({"n": F.regexp_count(text, F.lit(TOKEN)).cast("bigint"), "form": form})
    ends = first % (F.col("n") + 1), second % (F.col("n") + 1)
    parts = F.when(F.col("form") != "plain", cut(text, F.least(*ends), F.greatest(*ends)))
    prefix, middle, suffix = (F.col("_parts")[i] for i in range(3))
    return counted.withColumn("_parts", parts).select(
        *[c for c in counted.columns],
        F.when(F.col("form") == "psm", F.concat(F.lit("<P>"), prefix, F.lit("<S>"), suffix, F.lit("<M>"), middle))
        .when(F.col("form") == "spm", F.concat(F.lit("<S>"), suffix, F.lit("<P>"), prefix, F.lit("<M>"), middle))
        .otherwise(text)
        .alias("output"),
        prefix.alias("prefix"),
        middle.alias("middle"),
    )


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged."""
    parts = F.split(output, MARKS)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was cut, with checksums of its new form and of the text restored from it."""
    docs = fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        "n",
        "form",
        F.length("prefix").cast("bigint").alias("prefix_chars"),
        F.length("middle").cast("bigint").alias("middle_chars"),
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
