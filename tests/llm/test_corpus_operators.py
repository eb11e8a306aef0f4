"""SimHash groups, source mix, line deduplication, URL filter and decontamination on small tables."""

import math
import random

import numpy as np
import pytest

from tiematch.llm import components, decontaminate, mixing, simhash, url_filter

DOCS = "doc_id bigint, text string"


def groups(pairs, nodes):
    """Smallest reachable number of each node, by brute force."""
    first = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(first[a], first[b])
            changed |= first[a] != low or first[b] != low
            first[a] = first[b] = low
    return first


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(2)
    nodes = list(range(300))
    names = rng.sample(range(10**6), 300)
    pairs = [(i, i + 1) for i in range(80)] + [(100, i) for i in range(101, 180)] + [(200 + i, 200 + (i + 1) % 50) for i in range(50)]
    edges = spark.createDataFrame([(names[a], names[b]) for a, b in pairs + pairs[:5]] + [(1, 1)], "a bigint, b bigint")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    want = groups(pairs, nodes)
    linked = {n for p in pairs for n in p}
    assert set(found) == {names[n] for n in linked}
    assert all((found[names[a]] == found[names[b]]) == (want[a] == want[b]) for a in linked for b in linked)


@pytest.mark.parametrize("tile", [2048, 8])
def test_near_fingerprints_against_brute_force(spark, monkeypatch, tile):
    """Also with tiles so small that crowded keys are cut."""
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = random.Random(5)
    prints = [0, (1 << 64) - 1]
    for _ in range(25):
        base = rng.getrandbits(64)
        prints += [base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(12)]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    fps = spark.createDataFrame([(p,) for p in {*signed}], "fp bigint")
    links = simhash._links(simhash._tiled(simhash._keyed(fps, 2), 2), 2)
    found = [(r.a, r.b) for r in links.collect()]
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
    want = groups([(a, b) for a in signed for b in signed if near(a, b)], signed)
    assert groups(found, signed) == want


def test_near_duplicate_documents(spark):
    rng = random.Random(8)
    words = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
    near = words[:1500] + ["x"] + words[1501:]
    rows = [(5, " ".join(words)), (3, " ".join(near)), (9, " ".join(words).upper()), (7, None), (8, " "), (4, "other text"), (4, "other text")]
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect())
    assert got == [(3, 3), (4, 4), (4, 4), (5, 3), (7, 7), (8, 7), (9, 3)]
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, None if i % 9 == 0 else "abc"[i % 3], rng.randint(0, 50)) for i in range(600)]
    rows += [(1000 + i, "tiny", 1) for i in range(5)] + [(2000, "void", 0)]
    sized = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    got = mixing.mix(sized).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in got)
    taken, target = {}, {}
    for r in got:
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    total = sum(r[2] for r in rows)
    assert all(abs(taken[s] - target[s]) <= 1 for s in target) and abs(sum(target.values()) - total) < 1e-6 * total
    assert target["tiny"] == 15 and target["void"] == 0  # three times their size
    cap = {s: 3 * sum(r[2] for r in rows if r[1] == s) for s in target}
    weights = {"a": 1, "b": 2, "c": 3, "tiny": 1, "void": 2, None: 3}
    level = max(target[s] / w for s, w in weights.items())
    assert all(target[s] == pytest.approx(min(cap[s], level * w)) for s, w in weights.items())
    again = {(r.doc_id, r.taken) for r in mixing.mix(sized.repartition(7)).collect()}
    assert again == {(r.doc_id, r.taken) for r in got}
    assert all(r.taken % r.size == 0 for r in mixing.mix(sized, whole_documents=True).collect() if r.size)
    assert mixing.mix(sized.limit(0)).count() == 0


def distance_at_most_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :])


def test_urls(spark):
    urls = [None, "no scheme", "HTTP://A.Example.NET/en/x?q", "http://x.net", "http://x.net/", "https://a.org/fr/1#f", "http://example.com/de/", "http://notexample.com/de/"]
    urls += ["http://www.freebets.com/a", "http://good.com/a/b"] + [f"http://site{i}.com/news" for i in range(20)]
    urls += [f"http://{name}-bets.com/news" for name in ("best", "top", "my", "go", "all")]
    html = "<p>free bets and good news on this site, free news</p>"
    pages = spark.createDataFrame([(i, u, html) for i, u in enumerate(urls)], "page_id bigint, url string, html string")
    got = [tuple(r)[1:5] for r in url_filter.judge_urls(pages).orderBy("page_id").collect()]
    assert got[:10] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.net", "/en/x", "example.net/en/", "allow"),
        ("x.net", "", None, "allow"), ("x.net", "/", "net/", "block"), ("a.org", "/fr/1", "org/fr/", "allow"),
        ("example.com", "/de/", "example.com/de/", "block"), ("notexample.com", "/de/", None, "allow"),
        ("www.freebets.com", "/a", None, "block"), ("good.com", "/a/b", None, "allow"),
    ]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_urls_with_long_varied_paths(spark):
    """Few unwanted hosts among many pages, whose paths have ordinary words."""
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(rng.choices(letters, k=7)) for _ in range(5000)]
    path = lambda: "/".join(rng.choices(words, k=6))
    hosts = ["www.casino.com"] * 40 + ["www.warez.com"] + ["roulette.casino.com"] * 40 + ["www.roulette.com"] * 5
    hosts += [f"www.{rng.choice(words)}.com" for _ in range(8000)]
    html = " ".join([*words, "www", "roulette"])
    pages = [(i, f"http://{h}/{path()}", html if i == 0 else "") for i, h in enumerate(hosts)]
    got = url_filter.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    blocked = {r.page_id for r in got.where("verdict = 'block'").collect()}
    assert blocked >= set(range(86)) and len(blocked) <= 86 + 8


def test_terms_inside_longer_names_block_nothing(spark):
    hosts = ["middlesex.edu", "sloan.org", "soundtrack.com", "essex.org", "cheap-pills.com"]
    pages = [(i, f"http://{h}/a", "<p>es and cheap pills</p>") for i, h in enumerate(hosts)]
    pages.append((5, "http://long.com/" + "pills" * 4000, None))
    got = url_filter.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    assert [r.verdict for r in got.orderBy("page_id").collect()][:5] == ["allow"] * 4 + ["block"]


def test_splits_against_all_splits():
    """The cheapest of all ways to cut a name into known words, on random names and vocabularies."""
    rng = random.Random(3)

    def splits(name, counts):
        if not name:
            return [(0.0, [])]
        heads = [name[:k] for k in range(1, len(name) + 1) if name[:k] in counts]
        return [(math.log(999 / counts[h]) + c, [h, *rest]) for h in heads for c, rest in splits(name[len(h) :], counts)]

    for _ in range(300):
        name = "".join(rng.choices("ab", k=rng.randint(1, 9)))
        counts = {"".join(rng.choices("ab", k=rng.randint(1, 4))): rng.randint(1, 900) for _ in range(6)}
        pieces = [(i, len(w), n) for w, n in counts.items() for i in range(len(name)) if name.startswith(w, i)]
        got, ways = url_filter.split_name(name, pieces, 999), splits(name, counts)
        cost = sum(math.log(999 / counts[w]) for w in got) if ways else None
        assert "".join(got) == name and (math.isclose(cost, min(ways)[0]) if ways else got == [name])


def test_words_in_names():
    counts = {"free": 50, "bets": 10, "be": 90, "f": 5}
    pieces = [(i, len(w), n) for w, n in counts.items() for i in range(8) if "freebets"[i:].startswith(w)]
    assert url_filter.split_name("freebets", pieces, 200) == ["free", "bets"]


def test_common_subsequence():
    rng = random.Random(1)
    for _ in range(100):
        a, b = ([rng.randrange(5) for _ in range(rng.randint(1, 25))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert decontaminate.common_words(a, np.array(b)) == table[-1][-1]


def test_benchmark_leaks(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "of", "and"]) if rng.random() < 0.4 else f"w{rng.randrange(4000)}"
    text = lambda n: [word() for _ in range(n)]
    items = {i: text(rng.choice([12, 30, 60, 150])) for i in range(40)}
    docs, want = [], set()
    for d in range(300):
        words = text(rng.choice([0, 40, 300, 900]))
        if d % 3 == 0:
            i = rng.randrange(40)
            leak = [w if rng.random() > 0.08 else "changed" for w in items[i]] if d % 2 else [w.upper() + "," for w in items[i]]
            at = rng.randint(0, len(words))
            words[at:at] = leak
            want.add((d, i))
        docs.append((d, " ".join(words)))
    bench = [(i, " ".join(w)) for i, w in items.items()] + [(90, None), (91, "")]
    benchmark = spark.createDataFrame(bench, "item_id bigint, text string")
    frame = spark.createDataFrame(docs + [(900, None)], DOCS)
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(frame, benchmark).collect()}
    assert not got - want and len(got & want) >= 0.95 * len(want)
    in_blocks = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(frame, benchmark, block=15).collect()}
    assert not in_blocks - want and len(in_blocks & want) >= 0.95 * len(want)
    assert decontaminate.find_leaks(frame, benchmark.limit(0)).count() == 0
    assert decontaminate.find_leaks(frame.limit(0), benchmark).count() == 0


def test_every_whole_passage_of_a_large_benchmark(spark, data_root):
    rng = random.Random(8)
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").where("length(text) > 600")
    texts = {r.doc_id: b" ".join(decontaminate.normal_words(r.text)) for r in docs.collect()}
    items = {}
    for i in range(2000):
        words = rng.choice(list(texts.values())).split()
        n = rng.randint(8, 59) if i % 20 else rng.randint(4, 7)
        at = rng.randint(0, max(0, len(words) - n))
        items[i] = b" ".join(words[at : at + n])
    want = {(d, i) for d, text in texts.items() for i, p in items.items() if b" " + p + b" " in b" " + text + b" "}
    benchmark = spark.createDataFrame([(i, p.decode()) for i, p in items.items()], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).where("share = 1").collect()}
    assert len(want) >= 2000 and not want - got
