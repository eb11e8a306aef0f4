"""Byte-level byte-pair encoding and decoding with Spark's higher-order functions.

A text is cut into pieces by the vocabulary's split pattern. A piece starts as an array
of single bytes, and a fold joins the neighbours whose union has the lowest rank until
no union has one; what is left are the tokens. Ranks come from a constant table.

Few different pieces make up most of a corpus. The most frequent ones are therefore
encoded once, and the documents look their ids up in a second table; all other pieces
are folded where they stand. The number of remembered pieces changes the speed only.

NULL and empty texts have no tokens; repeated rows are each encoded; an empty table gives
an empty one; other columns, whatever their names, are not touched. A text may be as long as
one row can hold; a single piece takes time with the square of its length (about 1 s for
20,000 letters without a break).
"""

from __future__ import annotations

import base64
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiematch.llm.constant_map import bind, constant_array, constant_map, look_up
from tiematch.session import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The pattern that belongs to the vocabulary; (?U) lets \s stand for all Unicode white space.
SPLIT = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 1 << 17
LONGEST_REMEMBERED = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def pieces(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT), F.lit(0))


def fold_merges(piece: Column, ranks: Column) -> Column:
    """Ids of one piece, joined by spaces.

    ``parts`` holds the tokens so far behind an empty place, and ``joins`` the rank of each one
    joined with its right neighbour.
    """
    rank = lambda token: look_up(ranks, token)
    size = F.octet_length(piece)

    def merge(state: Column, lowest: Column) -> Column:
        parts, joins = state["parts"], state["joins"]

        def at(i: Column) -> Column:
            def joined(token: Column) -> Column:
                around = F.array(
                    F.concat(F.element_at(parts, i - 1), token), F.concat(token, F.try_element_at(parts, i + 2))
                )
                return F.struct(
                    F.concat(F.slice(parts, F.lit(1), i - 1), F.array(token), F.slice(parts, i + 2, size)).alias("parts"),
                    F.concat(
                        F.slice(joins, F.lit(1), i - 2), F.transform(around, rank), F.slice(joins, i + 2, size)
                    ).alias("joins"),
                )

            return bind(F.concat(F.element_at(parts, i), F.element_at(parts, i + 1)), joined)

        return bind(F.array_position(joins, lowest).cast("int"), at)

    def step(state: Column, _: Column) -> Column:
        return bind(F.array_min(state["joins"]), lambda low: F.when(low.isNull(), state).otherwise(merge(state, low)))

    def start(data: Column) -> Column:
        single = F.transform(F.sequence(F.lit(0), size), lambda i: F.when(i > 0, F.substring(data, i, F.lit(1))))
        pairs = F.transform(F.sequence(F.lit(0), size), lambda i: F.when((i > 0) & (i < size), F.substring(data, i, F.lit(2))))
        return F.struct(single.alias("parts"), F.transform(pairs, rank).alias("joins"))

    ids = lambda state: F.array_join(F.transform(F.slice(state["parts"], F.lit(2), size), rank).cast("array<string>"), " ")
    return F.aggregate(F.sequence(F.lit(1), size), bind(piece.cast("binary"), start), step, ids)


def remembered_pieces(docs: DataFrame, ranks: Column, limit: int) -> dict[str, str]:
    """Ids of the corpus's most frequent pieces; their number and length are bounded."""
    counts = docs.select(F.explode(pieces(F.col("text"))).alias("piece")).groupBy("piece").count()
    common = counts.where(F.length("piece") <= LONGEST_REMEMBERED).orderBy(F.desc("count"), "piece").limit(limit)
    ids = bind(ranks, lambda r: fold_merges(F.col("piece"), r)).alias("ids")
    return {r.piece: r.ids for r in common.repartition(16).select("piece", ids).collect()}


def encode(docs: DataFrame, ranks: dict[bytes, int], remembered: int = REMEMBERED) -> DataFrame:
    """``docs`` with ``ids``: the text's token ids as decimal numbers, joined by spaces."""
    table = constant_map(ranks, "binary", "int")
    known = constant_map(remembered_pieces(docs, table, remembered), "string", "string")

    def of_piece(constants: Column):
        return lambda p: F.coalesce(look_up(constants["known"], p), fold_merges(p, constants["ranks"]))

    constants = F.struct(table.alias("ranks"), known.alias("known"))
    ids = bind(constants, lambda c: F.array_join(F.transform(pieces(F.col("text")), of_piece(c)), " "))
    return docs.withColumn("ids", ids)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that space-joined ids stand for."""
    names = {i: token.hex() for token, i in ranks.items()}
    tokens = constant_array([names.get(i) for i in range(max(names) + 1)], "string")
    numbers = F.when(ids == "", F.array().cast("array<int>")).otherwise(F.split(ids, " ").cast("array<int>"))
    return F.unhex(bind(tokens, lambda t: F.array_join(F.transform(numbers, lambda i: F.element_at(t, i + 1)), "")))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, and checksums of its ids and of the text decoded from them."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    docs = encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    spaces = F.length("ids") - F.length(F.replace("ids", F.lit(" "), F.lit("")))
    return docs.select(
        "doc_id",
        F.when(F.col("ids") == "", 0).otherwise(spaces + 1).cast("bigint").alias("n_tokens"),
        F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
