"""Quality rules, secrets, token counts, token files and the quality model on small tables."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tiematch.llm import quality_model, quality_rules, secrets, token_counts, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, repeated rows and a column whose name clashes with a result's."""
    rng = random.Random(4)
    parts = ["a", "The", "'s", " ", "  ", "\n", " \n", "\t", "é", "ß", "12", "|", "<|endoftext|>", "\x1c", "　", "日本", "😀", ".", ","]
    texts = [None, "", " ", "\n\n", "x" * 5000, "one two three " * 3000, "a b\na b\n\na  b"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", i, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:3], SCHEMA).cache()


def test_rule_metrics(odd_docs):
    got = quality_rules.judge(odd_docs, ["doc_id", "text"]).collect()
    assert len(got) == odd_docs.count()
    for r in got:
        text = r.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r.kept and r.base_failed)


def test_bad_hosts_lose_their_documents(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, "short" if i % 20 else good, None, "bad", 0, None) for i in range(200)]
    rows += [(1000 + i, good if i % 20 else "short", None, f"good{i % 5}", 0, None) for i in range(200)]
    rows += [(2000, "short", None, "new", 0, None), (2001, good, None, "new", 0, None)]
    kept = {r.doc_id for r in quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == {r[0] for r in rows if r[1] == good and r[3] != "bad"}


def test_token_counts_and_files_equal_the_tokenizer(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = odd_docs.dropDuplicates(["doc_id"])
    want = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    counts = token_counts.count_tokens(odd_docs, path).collect()
    assert len(counts) == odd_docs.count() and all(r.n_tokens == len(want[r.doc_id]) for r in counts)
    start = 0
    for r in token_files.encode_and_check(docs, path).orderBy("start").collect():
        ids = np.array([*want[r.doc_id], 0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert start == sum(map(len, want.values())) + len(want)


def test_token_files_can_be_mapped(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(3, "b c"), (1, "a"), (2, None)], "doc_id bigint, text string")
    kind = token_files.write_token_files(docs, f"{scratch}/files", path)
    found = []
    for name in sorted(f for f in os.listdir(f"{scratch}/files") if f.startswith("part-")):
        ids, doc_ids, ends = token_files.split_file(np.memmap(f"{scratch}/files/{name}", np.uint8, "r"), kind)
        found += [(int(d), ids[a:b].tolist()) for d, a, b in zip(doc_ids, [0, *ends], ends)]
    encode = lambda t: Tokenizer.from_file(path).encode(t).ids
    assert found == [(1, [*encode("a"), 0]), (2, [0]), (3, [*encode("b c"), 0])]


def test_secrets():
    # All credentials here are made up for the test.
    text = 'Token = abc\napi_key: "Zk3l9Qm2x8"\nk = "hunter2Zq9x!pw"\ndb_pwd = k\nAKIA0123456789AB AKIA12 ' + "0a" * 16
    spans = secrets.secret_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("assign", 'api_key: "Zk3l9Qm2x8'), ("literal", "hunter2Zq9x!pw"), ("access", "AKIA0123456789AB"), ("hex", "0a" * 16),
    ]
    clean = 'Note: this is fine. password_file = "/etc/Zx9q12" secret_name: x client_secret = "changeme123" ratio = 0.5'
    assert [s for s in secrets.secret_spans(clean) if s[0] == "literal"] == []
    assert [k for k, *_ in secrets.secret_spans('part = "A8f3k" + "Q0zP1x"\nauth["clientSecret"] = part')] == ["literal"] * 2


@pytest.mark.parametrize(
    "line, value",
    [  # All credentials here are made up for the test.
        ('DB_PASSWORD = "p4$$w0rd!Kz9"', "p4$$w0rd!Kz9"),
        ("DB_PASSWORD=p4$$w0rd!Kz9", "p4$$w0rd!Kz9"),
        ('db_pwd = "Q<7{k*2mZ!"', "Q<7{k*2mZ!"),
        ('passphrase: "correct horse battery staple"', "correct horse battery staple"),
        ('password = "exchange horses daily"', "exchange horses daily"),
        ("pwd_2 = 'opensesame'", "opensesame"),
        ('passphrase = "password1"', "password1"),
    ],
)
def test_chosen_passwords(line, value):
    assert ("literal", line.index(value), line.index(value) + len(value)) in secrets.secret_spans(line)


@pytest.mark.parametrize(
    "value",
    ['"${DB_PASSWORD}"', '"<your password>"', '"************"', '"xxxxxxxxxx"', '"changeme123"', '"$DB_PASSWORD"', '"{{ vault.pwd }}"',
     '"Enter your password"', '"Bearer ${API_TOKEN}"', "$this->password", "currentfolder"],
)
def test_placeholders(value):
    assert secrets.secret_spans(f"db_pwd = {value}") == []


def test_secret_columns(spark, scratch, odd_docs):
    # A made-up access key between odd rows.
    key = spark.createDataFrame([(999, "é AKIA0123456789AB", None, None, 0, None)], SCHEMA)
    odd_docs.union(key).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in secrets.document_secrets(spark, scratch).collect()}
    assert rows[999].n_access == 1 and rows[999].spans == "access:2:18"
    assert rows[999].base_sha256 == hashlib.sha256(b"access:2:18").hexdigest()
    assert rows[0].n_hex == 0 and rows[0].spans == "" and rows[0].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_quality_model_on_held_out_documents(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    scored = quality_model.scored_documents(spark, d)
    labels = spark.read.parquet(f"{d}/labels.parquet")
    held = scored.join(labels, "doc_id").where("held_out").select(F.avg((F.col("quality") == F.col("predicted")).cast("int")))
    assert held.first()[0] > 0.95
    assert scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0


def test_quality_model_without_labels(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r.score for r in quality_model.score_quality(odd_docs, none).collect()} == {0.5}


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert quality_rules.judge(none).count() == 0
    assert secrets.find_secrets(none).count() == 0
    assert token_counts.count_tokens(none, path).count() == 0
    assert token_files.encode_and_check(none, path).count() == 0
    assert quality_model.score_quality(none, spark.createDataFrame([(1, 1)], "doc_id bigint, quality int")).count() == 0


def test_constants_that_double_on_every_line():
    """Made-up source text; copying the constants' values would take 2^100 steps."""
    lines = ['x0 = "Zk3"', *(f"x{i + 1} = x{i} + x{i}" for i in range(100)), 'password = x100 + "9qL7w!"']
    text = "\n".join(lines)
    spans = [text[a:b] for kind, a, b in secrets.secret_spans(text) if kind == "literal"]
    assert spans == ["Zk3", "9qL7w!"]


def test_secret_under_a_very_long_name():
    text = "password_" + "of_the_server_" * 50 + 'x = "Zk3!9qL7w"'
    assert [text[a:b] for kind, a, b in secrets.secret_spans(text) if kind == "literal"] == ["Zk3!9qL7w"]


def test_plain_secrets_against_brute_force():
    """Every start and every end is tried, on texts made of pieces of secrets."""
    rng = random.Random(17)
    parts = ["password", "API_KEY", "apikey", "token", "Secret", '"', "'", " ", "=", ":", "AKIA", "ABCD1234", "0123456789abcdef", "é", "\n", "a/b+c.d", "%"]
    plain = {
        "assign": (r"(?ai:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 8),
        "access": (r"(AKIA[A-Z0-9]+)", 16),
        "hex": (r"([0-9a-f]+)", 32),
    }
    for _ in range(300):
        text, want = "".join(rng.choices(parts, k=rng.randint(1, 14))), []
        for kind, (pattern, least) in plain.items():
            at = 0
            while at < len(text):
                ends = [e for e in range(len(text), at, -1) if re.fullmatch(pattern, text[at:e])]
                if ends and len(re.fullmatch(pattern, text[at : ends[0]])[1]) >= least:
                    want.append((kind, at, ends[0]))
                at = ends[0] if ends else at + 1
        found = [s for s in secrets.secret_spans(text) if s[0] != "literal"]
        assert found == sorted(want, key=lambda s: (s[1], secrets.KINDS.index(s[0])))
