"""Byte-pair encoding, fill-in-middle texts and vector codes against plain versions of each."""

import hashlib
import math
import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from tiematch.llm import byte_pairs, constant_map, fill_middle, vector_codes

ODD_TEXTS = [None, "", " ", "\n\n  x", "a" * 3000, "naïve  café 　ß", " x\x85\x1c y", "I'll we've 'S 's", "日本語のテキスト" * 20,
             "x\u0000y", "🙂🙂👩‍👩‍👧 ok", "<|endoftext|>", "1234567.890", "<P>marked", "a<S", "$1 \\ {2}"]


def random_texts(seed, n):
    rng = random.Random(seed)
    letters = "aabcdehilnorst ETA  .,'\n\t09éß世🙂"
    return ["".join(rng.choices(letters, k=rng.randint(0, 200))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = list(enumerate(ODD_TEXTS + random_texts(4, 300))) + [(0, None), (3, ODD_TEXTS[3])]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("ids_of", F.lit(1))
    return frame, rows


def test_constant_map(spark):
    table = {f"key {i}": i for i in range(5000)} | {"": -1}
    keys = spark.createDataFrame([(k,) for k in [*table, "no key", "key 5000"]], "k string")
    found = keys.select("k", constant_map.bind(constant_map.constant_map(table, "string", "int"), lambda t: constant_map.look_up(t, F.col("k"))).alias("v"))
    assert {r.k: r.v for r in found.collect()} == table | {"no key": None, "key 5000": None}


@pytest.mark.parametrize("remembered", [0, 50])
def test_encoding_equals_the_library(spark, docs, remembered):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.encode(docs[0], ranks, remembered)
    got = sorted(tuple(r) for r in encoded.select("doc_id", "ids", byte_pairs.decode(F.col("ids"), ranks)).collect())
    plain = [(i, text or "") for i, text in docs[1]]
    assert got == sorted((i, " ".join(map(str, library.encode_ordinary(t))), t.encode()) for i, t in plain)
    assert byte_pairs.encode(docs[0].limit(0), ranks).count() == 0


def test_fill_in_middle(spark, docs):
    done = fill_middle.fill_in_middle(docs[0], seed=7)
    done = done.withColumn("restored", fill_middle.restore(F.col("output"), F.col("form")))
    got = {r.doc_id: r for r in done.collect()}
    forms = set()
    for doc_id, text in docs[1]:
        text, row = text or "", got[doc_id]
        tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
        want = {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}", "plain": text}
        plain = not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        assert (row.n, row.form, row.output, row.restored) == (len(tokens), form, want[form], text)
        assert (row.prefix, row.middle) == ((None, None) if plain else (prefix, middle))
        forms.add(form)
    assert forms == {"psm", "spm", "plain"} and done.limit(0).count() == 0


def test_fill_in_middle_of_a_very_long_text(spark):
    texts = spark.createDataFrame([(i, x * 1_000_000) for i, x in enumerate(["a ", "ab", "é", "a.b"])], "doc_id int, text string")
    done = fill_middle.fill_in_middle(texts)
    assert done.where(fill_middle.restore(F.col("output"), F.col("form")) == F.col("text")).count() == 4


def plain_codes(rows, parts, entries, rounds):
    """k-means per part in plain Python."""
    rows = [r for r in rows if r[1] and len(r[1]) == 8 and all(x is not None and math.isfinite(x) for x in r[1])]
    width = 8 // parts
    cut = lambda v: [[math.floor(256 * x) for x in v[p * width : (p + 1) * width]] for p in range(parts)]
    vectors = [cut(r[1]) for r in sorted(rows, key=lambda r: r[:2])]
    books = [[v[p] for v in vectors[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: [min((away(v[p], e), i) for i, e in enumerate(books[p])) for p in range(parts)]
    for _ in range(rounds):
        found = [nearest(v) for v in vectors]
        for p in range(parts):
            for i in {f[p][1] for f in found}:
                mine = [v[p] for v, f in zip(vectors, found) if f[p][1] == i]
                books[p][i] = [sum(c) // len(mine) for c in zip(*mine)]
    codes = ((r[0], bytes(i for _, i in n), sum(d for d, _ in n)) for r in rows for n in [nearest(cut(r[1]))])
    return sorted(codes), books


@pytest.mark.parametrize("entries, rounds, grain", [(40, 2, 50), (40, 6, 3), (3, 3, 50), (200, 2, 50)])
def test_vector_codes(spark, entries, rounds, grain):
    """A coarse grain gives many equal distances."""
    rng = random.Random(entries)
    number = lambda: rng.randint(-grain, grain) / 8
    rows = [(i, [number() for _ in range(8)], i % 3 or None) for i in range(150)]
    rows += [(7, rows[9][1], 1), (-1, None, 1), (-2, [float("nan")] * 8, 1), (-3, [None] * 8, 1), (200, [1.0] * 4, 1), (201, [], 1)]
    rows += [(300 + i, [2.5] * 8, 5) for i in range(60)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").withColumn("sums", F.lit("x"))
    coded, books = vector_codes.compress(vectors.repartition(5), parts=4, entries=entries, rounds=rounds)
    want, want_books = plain_codes(rows, 4, entries, rounds)
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in coded.collect()) == want
    assert books.tolist() == want_books


def test_no_vectors(spark):
    empty = spark.createDataFrame([(1, None, 2)], "vec_id bigint, embedding array<float>, label int")
    assert vector_codes.compress(empty)[0].count() == 0
