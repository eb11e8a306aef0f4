"""Hand-sized markets whose matchings and round counts were worked out by hand."""

import pytest

from tiematch.operators import solvers as SV

from helpers import market_edges, pairs_of, rounds_of

MARKETS = {
    # name: (proposers, acceptors, gale-shapley pairs, gs rounds, kiraly pairs, kiraly rounds)
    1: ("strict", "1: 1 2 3; 2: 2 3 1; 3: 3 1 2", "1: 2 3 1; 2: 3 1 2; 3: 1 2 3",
        {(1, 1), (2, 2), (3, 3)}, 1, {(1, 1), (2, 2), (3, 3)}, 1),
    2: ("chain", "1: 1 2; 2: 1 2; 3: 1 2", "1: 3 2 1; 2: 3 2 1",
        {(2, 2), (3, 1)}, 2, {(2, 2), (3, 1)}, 6),
    3: ("promote", "1: 1 2; 2: 1", "1: 1 -2; 2: 1",
        {(1, 1)}, 1, {(1, 2), (2, 1)}, 4),
    4: ("proposer_tie", "1: 1 -2; 2: 1", "1: 1 2; 2: 1",
        {(1, 1)}, 1, {(1, 2), (2, 1)}, 3),
    5: ("flighty", "1: 1 -2; 2: 3 1; 3: 3", "1: 1 2; 2: 1; 3: 3 2",
        {(1, 1), (3, 3)}, 2, {(1, 2), (2, 1), (3, 3)}, 4),
    6: ("incumbent", "1: 2 1; 2: 1; 3: 2", "1: 1 -2; 2: 3 1",
        {(2, 1), (3, 2)}, 2, {(1, 1), (3, 2)}, 6),
}


@pytest.fixture(scope="module")
def edges(spark):
    return market_edges(spark, {m: (v[1], v[2]) for m, v in MARKETS.items()}).cache()


@pytest.mark.parametrize("algorithm,pair_i,round_i", [(SV.GALE_SHAPLEY, 3, 4), (SV.KIRALY, 5, 6)])
def test_fixture_markets(edges, algorithm, pair_i, round_i):
    res = SV.solve(edges, algorithm)
    got, rounds = pairs_of(res), rounds_of(res)
    for m, v in MARKETS.items():
        assert got.get(m, set()) == v[pair_i], (v[0], algorithm)
        assert rounds.get(m) == v[round_i], (v[0], algorithm)
    assert res.converged


def test_trace_counts_match_next_round(edges):
    res = SV.solve(edges, SV.KIRALY)
    rows = sorted((r.market_id, r.round_no, r.proposals, r.active_free_proposers) for r in res.trace.collect())
    by_market = {}
    for m, k, p, a in rows:
        by_market.setdefault(m, []).append((k, p, a))
    for m, seq in by_market.items():
        assert [k for k, _, _ in seq] == list(range(len(seq)))
        for (k, p, a), nxt in zip(seq, seq[1:] + [None]):
            assert a == (nxt[1] if nxt else 0)


def test_max_rounds_and_resume(spark, edges):
    full = SV.solve(edges, SV.KIRALY)
    part = SV.solve(edges, SV.KIRALY, max_rounds=2)
    assert part.rounds == 2 and not part.converged
    conv = {r.market_id: r.converged for r in part.market_converged.collect()}
    assert conv[1] is True and conv[2] is False
    done = SV.resume(spark, part.state_dir)
    assert pairs_of(done) == pairs_of(full)
    assert rounds_of(done) == rounds_of(full)


def test_max_rounds_must_be_positive(edges):
    with pytest.raises(ValueError):
        SV.solve(edges, SV.GALE_SHAPLEY, max_rounds=0)


def test_small_markets_run_all_their_rounds_in_one_block(spark):
    # Everybody agrees who is best, so that each round settles one pair.
    sides = spark.range(1, 21).withColumnRenamed("id", "proposer_id").crossJoin(spark.range(1, 21).withColumnRenamed("id", "acceptor_id"))
    edges = sides.selectExpr(
        "1L AS market_id", "*", "acceptor_id AS p_rank", "acceptor_id AS p_pos", "proposer_id AS a_rank", "proposer_id AS a_pos"
    )
    res = SV.gale_shapley(edges)
    assert res.converged and res.rounds == 20
    assert [(first, last) for first, last, _ in res.save["blocks"]] == [(-1, 0), (0, 20)]
    assert {(r.proposer_id, r.acceptor_id) for r in res.pairs.collect()} == {(i, i) for i in range(1, 21)}


def test_finished_markets_save_only_their_pairs(spark):
    """Ten proposers each list the same ten acceptors; of the 100 edges, the ten held ones stay."""
    edges = spark.range(100).selectExpr(
        "1L AS market_id", "id div 10 AS proposer_id", "id % 10 AS acceptor_id",
        "id % 10 + 1 AS p_rank", "id % 10 + 1 AS p_pos", "id div 10 + 1 AS a_rank", "id div 10 + 1 AS a_pos",
    )
    for small_market in (0, SV.SMALL_MARKET):
        res = SV.solve(edges, SV.GALE_SHAPLEY, small_market=small_market)
        assert sorted((r.proposer_id, r.acceptor_id) for r in res.state().collect()) == [(i, i) for i in range(10)]


def test_saves_pack_each_market_into_one_row(spark, scratch, monkeypatch):
    # A made-up market in which all four proposers rank the acceptors alike, so that one more is settled in each round.
    men, women = (";".join(f"{i}: 1 2 3 4" for i in range(1, 5)) for _ in range(2))
    edges, write, saves = market_edges(spark, {1: (men, women)}), SV._write_save, []

    def killed_after_two_saves(spark, state_dir, run, save):
        write(spark, state_dir, run, save)
        saves.append(save)
        if len(saves) == 2:
            raise KeyboardInterrupt

    monkeypatch.setattr(SV, "_write_save", killed_after_two_saves)
    with pytest.raises(KeyboardInterrupt):
        SV.solve_or_resume(edges, scratch, save_every=2, algorithm="gale_shapley")
    assert spark.read.parquet(*saves[1]["packed"]).count() == 1
    for more in (0, 1):  # a run that ends early leaves edges
        state = SV.resume(spark, scratch, max_rounds=more).state()
        assert canon(state) == canon(SV.solve(edges, "gale_shapley", max_rounds=2 + more).state())


def canon(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))
