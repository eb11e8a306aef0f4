"""Token ids of documents as flat binary files that a training job can memory-map.

Each file ``part-NNNNN…`` holds one range of documents in ``doc_id`` order:

1. the token ids as little-endian unsigned integers (16 bits when the vocabulary
   fits, else 32), every document followed by the end id;
2. one record per document: ``doc_id`` and the 64-bit offset at which it ends,
   counted in ids from the start of the file;
3. the number of documents.

Records are padded by one id, as Spark's text writer, which commits the files
safely on any file system, ends every piece it writes with the end id. A file's place in the whole
sequence is the sum of the ids in the files before it.

NULL and empty texts give only the end id; documents with equal ``doc_id`` stay
neighbours in any order; an empty table gives files without documents.
"""

from __future__ import annotations

import functools
import os
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tiematch.llm.tables import save
from tiematch.llm.word_memo import WordMemo, special_strings
from tiematch.session import new_work_dir, read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
_NO_ID = -(1 << 63)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def id_type(tokenizer_json: str) -> np.dtype:
    return np.dtype("<u2" if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else "<u4")


@functools.cache
def encoder(tokenizer_json: str) -> WordMemo:
    """Ids per word as bytes, kept for all tasks of a worker."""
    tokenizer, kind = Tokenizer.from_str(tokenizer_json), id_type(tokenizer_json)
    return WordMemo(
        lambda s: np.array(tokenizer.encode(s, add_special_tokens=False).ids, kind).tobytes(),
        special_strings(tokenizer_json),
    )


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> np.dtype:
    """Encode ``doc_id`` and ``text`` into token files under ``folder``; returns the type of the ids."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    kind = id_type(tokenizer_json)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = encoder(shared.value)
        index, end = [], 0
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                rows = batch.slice(i, 256)
                pieces = [b"".join(memo.parts(t or "")) for t in rows.column("text").to_pylist()]
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), pieces):
                    end += len(ids) // kind.itemsize + 1
                    index.append(struct.pack("<qQ", _NO_ID if doc_id is None else doc_id, end))
                yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.binary())], ["data"])
        yield pa.RecordBatch.from_arrays([pa.array([*index, struct.pack("<Q", len(index))], pa.binary())], ["data"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    separator = np.array([end_id], kind).tobytes().decode("latin-1")
    ordered.mapInArrow(encode, "data binary").select(F.col("data").cast("string")).write.options(
        lineSep=separator, encoding="ISO-8859-1"
    ).text(folder)
    return kind


def split_file(data: np.ndarray, kind: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids, ``doc_id`` values and end offsets in a file's bytes (from memory or ``np.memmap``)."""
    record = np.dtype([("doc_id", "<i8"), ("end", "<u8"), ("pad", f"V{kind.itemsize}")])
    foot = len(data) - 8 - kind.itemsize
    n = int(data[foot : foot + 8].view("<u8")[0])
    index = data[foot - n * record.itemsize : foot].view(record)
    return data[: foot - n * record.itemsize].view(kind), index["doc_id"], index["end"].astype("int64")


def read_token_files(spark: SparkSession, folder: str, kind: np.dtype) -> DataFrame:
    """Documents of token files: ``part``, ``doc_id``, ``part_start``, ``n_tokens``, ``ids``.

    ``ids`` holds the ids as little-endian 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content in zip(batch.column("part"), batch.column("content")):
                ids, doc_ids, ends = split_file(np.frombuffer(content.as_buffer(), np.uint8), kind)
                starts = np.r_[0, ends[:-1]]
                for i in range(0, len(ends), 256):
                    s, e = starts[i : i + 256], ends[i : i + 256]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([part.as_py()] * len(s), pa.int32()),
                            pa.array(doc_ids[i : i + 256], pa.int64(), mask=doc_ids[i : i + 256] == _NO_ID),
                            pa.array(s, pa.int64()),
                            pa.array(e - s, pa.int64()),
                            pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(s, e)], pa.binary()),
                        ],
                        ["part", "doc_id", "part_start", "n_tokens", "ids"],
                    )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    part = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int")
    return files.select(part.alias("part"), "content").mapInArrow(
        documents, "part int, doc_id bigint, part_start bigint, n_tokens bigint, ids binary"
    )


def encode_and_check(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write token files and read them back: place, length and checksum of every document."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "token-files")
    kind = write_token_files(docs, folder, tokenizer_path)
    found = read_token_files(spark, folder, kind).select(
        "part", "doc_id", "part_start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
    found = save(found, "token-index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = found.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    )
    return found.join(bases, "part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the token files written for the corpus."""
    return encode_and_check(read_table(spark, data_dir, "documents"), default_tokenizer())
