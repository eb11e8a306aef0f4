"""Count a byte-pair tokenizer's tokens with a finite-state transducer, without making the tokens.

The vocabulary is compiled into a deterministic transducer over bytes whose
transitions carry the change in the number of tokens. Its state holds, for each
place where a longer token may still have begun, the trie node reached, the token
before that place and the count there. A token may follow another if the
tokenizer keeps the two apart, which is all that the greedy merges require, so
exactly one token can end at each byte.

A text is cut where the tokenizer always starts anew. Such a chunk's state map
sends every state to the start, so chunks compose by adding their counts, in any
order. States and transitions are compiled when first met and then kept.

NULL and empty texts have no tokens; repeated rows are each counted.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiematch.llm.word_memo import WordMemo, special_strings
from tiematch.session import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

# White space by the Unicode property, and the tokenizer's pieces.
_S = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
)


def _byte_letters() -> dict[str, int]:
    """The printable letters that byte-level vocabularies write for bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Transducer:
    """Counts the tokens of byte strings that the tokenizer treats as one piece."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        letters = _byte_letters()
        read = lambda s: bytes(letters[c] for c in s)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(read(a), read(b)): i for i, (a, b) in enumerate(pairs)}
        self.trie: list[dict[int, int]] = [{}]
        self.tokens: dict[int, bytes] = {}
        for token in {bytes([b]) for b in range(256)} | {a + b for a, b in self.ranks}:
            node = 0
            for b in token:
                if b not in self.trie[node]:
                    self.trie[node][b] = len(self.trie)
                    self.trie.append({})
                node = self.trie[node][b]
            self.tokens[node] = token
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        start = ((0, b"", 0),)
        self.states, self.numbers = [start], {start: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def merge(self, data: bytes) -> list[bytes]:
        """The tokens of a short byte string, by repeatedly joining the pair of lowest rank."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ranks.get(p, len(self.ranks)) for p in zip(parts, parts[1:])]
            if (least := min(ranks)) == len(self.ranks):
                break
            i = ranks.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def may_follow(self, before: bytes, token: bytes) -> bool:
        key = (before, token)
        if key not in self.apart:
            self.apart[key] = self.merge(before + token) == [t for t in key if t]
        return self.apart[key]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """Next state, and by how much the number of tokens changes."""
        going, last = [], None
        for node, before, count in self.states[state]:
            node = self.trie[node].get(byte)
            if node is None:
                continue
            if last is None and node in self.tokens and self.may_follow(before, self.tokens[node]):
                last = (self.tokens[node], count + 1)
            if self.trie[node]:
                going.append((node, before, count))
        token, change = last
        new = (*((n, b, c - change) for n, b, c in going), (0, token, 0))
        number = self.numbers.setdefault(new, len(self.states))
        if number == len(self.states):
            self.states.append(new)
        self.moves[state << 8 | byte] = number, change
        return number, change

    def count(self, piece: bytes) -> int:
        state = total = 0
        moves = self.moves
        for byte in piece:
            state, change = moves.get(state << 8 | byte) or self.compile(state, byte)
            total += change
        return total


@functools.cache
def counter(tokenizer_json: str) -> WordMemo:
    """Token counts per word, kept for all tasks of a worker."""
    transducer, specials = Transducer(tokenizer_json), special_strings(tokenizer_json)
    special = regex.compile("|".join(map(regex.escape, specials)) or r"(?!)")

    def count(text: str) -> int:
        if text.isascii() and text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):  # one piece
            return transducer.count(text.encode())
        parts = special.split(text)
        pieces = (p for part in parts for p in PIECES.findall(part))
        return len(parts) - 1 + sum(transducer.count(p.encode()) for p in pieces)

    return WordMemo(count, specials)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = counter(shared.value)
        for batch in batches:
            counts = [sum(memo.parts(t.as_py() or "")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes")
    return docs.select("doc_id", size, "text").mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it is over the limit of a context window."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counted = count_tokens(read_table(spark, data_dir, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
