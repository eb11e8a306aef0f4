"""Reports that build on a matching: ceilings, repairs, changes, offers and runs that can be killed."""

import os

import pytest
from tiematch.operators.solvers import KIRALY, solve
from tiematch.plans import list_files, scored
from tiematch.sources import scores as S

from test_max_matching import largest


@pytest.fixture
def folder(data_root):
    return os.path.join(data_root, "odd")


def test_size_ceiling(spark, folder):
    markets = {}
    for r in scored.scored_edges(spark, folder).collect():
        markets.setdefault(r.market_id, []).append((r.proposer_id, r.acceptor_id))
    rows = scored.matching_size_ceiling(spark, folder).collect()
    assert {r.market_id: r.ceiling for r in rows} == {m: largest(e) for m, e in markets.items()}
    assert all(2 * r.size >= r.ceiling >= r.size and r.optimal == (r.quality == 1) for r in rows)


def test_match_changes(spark, folder, scratch):
    got = scored.match_changes(spark, folder, out_dir=f"{scratch}/new").collect()

    def partners(scores):
        pairs = solve(scored.edges_of(S.rank_scores(scores)), KIRALY).pairs.collect()
        return {(m, "proposer", p): a for m, p, a in pairs} | {(m, "acceptor", a): p for m, p, a in pairs}

    table = scored.load(spark, folder)
    old, new = partners(table.where("recorded_at < timestamp'2026-07-01 00:00:00 UTC'")), partners(table)
    name = lambda a, b: "gained" if a is None else "lost" if b is None else "moved"
    want = {(*k, old.get(k), new.get(k), name(old.get(k), new.get(k))) for k in old | new if old.get(k) != new.get(k)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert spark.read.parquet(f"{scratch}/new").count() == len(new) / 2


def test_extension_offers(spark, folder):
    got = [tuple(r) for r in scored.list_extension_offers(spark, folder).collect()]
    lists, roster = {}, set()
    for r in scored.rank_scores(spark, folder).collect():
        roster.add((r.market_id, r.side, r.owner_id))
        if r.candidate_id is not None:
            lists[r.market_id, r.side, r.owner_id, r.candidate_id] = r.rank
    held = {}
    for m, p, a in scored.kiraly_pairs(spark, folder).collect():
        held[m, "proposer", p], held[m, "acceptor", a] = lists[m, "proposer", p, a], lists[m, "acceptor", a, p]
    want = set()
    for (m, side, owner, named), rank in lists.items():
        other = "acceptor" if side == "proposer" else "proposer"
        unmatched = (m, other, named) in roster and (m, other, named) not in held
        if unmatched and (m, other, named, owner) not in lists and rank < held.get((m, side, owner), rank + 1):
            want.add((m, other, named, owner, rank, (m, side, owner) not in held))
    assert set(got) == want and len(got) == len(want)


def test_recoverable_run_can_be_started_again(spark, folder, scratch):
    rows = [sorted(list_files.recoverable_market_run(spark, folder, scratch).collect()) for _ in range(2)]
    assert rows[0] == rows[1] and all(r.verified and r.solve_ms > 0 for r in rows[0])
    written = spark.read.text(f"{scratch}/pairs/*").count()
    assert written == list_files.match_list_files(spark, folder).count() == sum(r.matching_size for r in rows[0])
    edges = list_files.mutual_edges(spark, folder).groupBy("market_id").count().collect()
    assert sorted((r.market_id, r.edges) for r in rows[0]) == sorted(map(tuple, edges))


@pytest.mark.parametrize("query", [scored.list_extension_offers, scored.unmatched_participants])
def test_reports_rank_the_scores_once(spark, data_root, query):
    report = query(spark, os.path.join(data_root, "odd"))
    assert report.count() > 0
    assert not any("pref_scores" in f for f in report.inputFiles())
