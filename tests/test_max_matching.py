"""The largest matching of random markets against augmenting paths tried one by one."""

import random

from pyspark.sql import functions as F

from tiematch.operators import max_matching
from tiematch.operators.max_matching import maximum_matching

SCHEMA = "market_id bigint, proposer_id bigint, acceptor_id bigint"


def largest(edges):
    """Size of a largest matching, by depth-first search from every proposer."""
    lists, holder = {}, {}
    for p, a in edges:
        lists.setdefault(p, []).append(a)

    def place(p, seen):
        for a in lists[p]:
            if a not in seen:
                seen.add(a)
                if a not in holder or place(holder[a], seen):
                    holder[a] = p
                    return True
        return False

    return sum(place(p, set()) for p in lists)


def test_largest_matching_of_random_markets(spark):
    rng = random.Random(12)
    markets = {}
    for m in range(60):
        n, density = rng.randint(1, 14), rng.choice([0.1, 0.2, 0.5])
        markets[m] = [(p, a) for p in range(n) for a in range(n) if rng.random() < density]
    markets[60] = [(i, i) for i in range(7)] + [(i, i + 1) for i in range(7)]  # one long path
    start = []
    for m, edges in markets.items():
        used = set()
        for p, a in sorted(edges, key=lambda e: (m == 60 and e[0] == e[1], rng.random())):
            if m % 3 and not {("p", p), ("a", a)} & used:
                used |= {("p", p), ("a", a)}
                start.append((m, p, a))
    edges = spark.createDataFrame([(m, *e) for m, es in markets.items() for e in es], SCHEMA)
    for small_market in (0, 30, max_matching.SMALL_MARKET):  # every market distributed, some of them, and none
        found = maximum_matching(edges, spark.createDataFrame(start, SCHEMA), small_market=small_market).collect()
        assert len({(r.market_id, r.proposer_id) for r in found}) == len({(r.market_id, r.acceptor_id) for r in found}) == len(found)
        assert all((r.proposer_id, r.acceptor_id) in markets[r.market_id] for r in found)
        sizes = {m: sum(r.market_id == m for r in found) for m in markets}
        assert sizes == {m: largest(es) for m, es in markets.items()}


def test_small_markets_need_no_job_for_each_level(spark, monkeypatch):
    monkeypatch.setattr(max_matching, "_search", None)
    edges = spark.createDataFrame([(1, i, i + k) for i in range(9) for k in (0, 1)], SCHEMA)
    start = spark.createDataFrame([(1, i, i + 1) for i in range(8)], SCHEMA)
    assert maximum_matching(edges, start).count() == 9


def test_no_edges(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert maximum_matching(none, none).where(F.lit(True)).count() == 0
