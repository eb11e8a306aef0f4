"""Solvers against brute force on many random small markets, solved together in one run."""

import itertools
import random

import pytest

from tiematch.operators import solvers as SV

from helpers import pairs_of


def random_market(rng, ties):
    n_p, n_a = rng.randint(1, 5), rng.randint(1, 5)
    edges = [(p, a) for p in range(1, n_p + 1) for a in range(1, n_a + 1) if rng.random() < 0.7]
    p_lists, a_lists = {}, {}
    for p, a in edges:
        p_lists.setdefault(p, []).append(a)
        a_lists.setdefault(a, []).append(p)

    def ranks(lst):
        rng.shuffle(lst)
        out, r = [], 0
        for i, c in enumerate(lst):
            if i == 0 or not (ties and rng.random() < 0.4):
                r += 1
            out.append((c, r, i + 1))
        return out

    pr = {p: ranks(lst) for p, lst in p_lists.items()}
    ar = {a: ranks(lst) for a, lst in a_lists.items()}
    rows = []
    for p, lst in pr.items():
        for a, r, pos in lst:
            ra, posa = next((r2, q) for c, r2, q in ar[a] if c == p)
            rows.append((p, a, r, pos, ra, posa))
    return rows


def stable(matching, rows):
    p_of = {p: a for p, a in matching}
    a_of = {a: p for p, a in matching}
    pr = {(p, a): r for p, a, r, _, _, _ in rows}
    ar = {(p, a): r for p, a, _, _, r, _ in rows}
    for p, a, rp, _, ra, _ in rows:
        if (p, a) in matching:
            continue
        p_better = p not in p_of or rp < pr[(p, p_of[p])]
        a_better = a not in a_of or ra < ar[(a_of[a], a)]
        if p_better and a_better:
            return False
    return True


def stable_matchings(rows):
    edges = [(p, a) for p, a, *_ in rows]
    best = []
    for k in range(len(edges) + 1):
        for combo in itertools.combinations(edges, k):
            ps = [p for p, _ in combo]
            accs = [a for _, a in combo]
            if len(set(ps)) == k and len(set(accs)) == k and stable(set(combo), rows):
                best.append(set(combo))
    return best


def test_partitioning_does_not_change_results(spark):
    rng = random.Random(3)
    rows = [(m, *r) for m in range(1, 41) for r in random_market(rng, True)]
    schema = "market_id bigint, proposer_id bigint, acceptor_id bigint, p_rank bigint, p_pos bigint, a_rank bigint, a_pos bigint"
    a = SV.solve(spark.createDataFrame(rows, schema), SV.KIRALY)
    b = SV.solve(spark.createDataFrame(list(reversed(rows)), schema).repartition(5), SV.KIRALY, num_partitions=3)
    assert pairs_of(a) == pairs_of(b)
    assert sorted(a.trace.collect()) == sorted(b.trace.collect())


def simulate(rows, kiraly):
    """Plain rounds over one market: the pairs, and per round the bids, live edges and held edges."""
    edges = [dict(zip(("p", "a", "pr", "pp", "ar", "ap"), r), held=False, struck=0, taken=False) for r in rows]
    limit, trace = 2 if kiraly else 1, []
    while True:
        live = [e for e in edges if e["struck"] < limit]
        for e in live:
            same = [f for f in live if f["p"] == e["p"]]
            e["unsure"] = kiraly and e["held"] and any(f["pr"] == e["pr"] and not f["taken"] for f in same)
            order = (lambda f: (f["struck"], f["pr"], f["taken"], f["pp"])) if kiraly else (lambda f: f["pp"])
            e["bid"] = not any(f["held"] for f in same) and e is min(same, key=order)
        bids = sum(e["bid"] for e in live)
        if not bids:
            return {(e["p"], e["a"]) for e in live if e["held"]}, trace
        trace.append((len(trace), bids, len(live), sum(e["held"] for e in live)))
        for a in {e["a"] for e in live}:
            mine = [e for e in live if e["a"] == a]
            play = [e for e in mine if e["bid"] or e["held"]]
            key = lambda e: (e["unsure"], e["ar"], -e["struck"], not e["held"], e["ap"]) if kiraly else (e["ar"], not e["held"], e["ap"])
            best = min(play, key=key, default=None)
            for e in play:
                if e is not best and (not kiraly or e["taken"] and not e["unsure"]):
                    e["struck"] += 1
            for e in mine:
                e["held"], e["taken"] = e is best, best is not None


@pytest.mark.parametrize("small_market", [0, 8, SV.SMALL_MARKET])
def test_pairs_and_counts_equal_plain_rounds(spark, small_market):
    """With every market distributed, some of them, and none."""
    rng = random.Random(21)
    markets = {m: random_market(rng, True) for m in range(1, 61)}
    rows = [(m, *r) for m, market in markets.items() for r in market]
    schema = "market_id bigint, proposer_id bigint, acceptor_id bigint, p_rank bigint, p_pos bigint, a_rank bigint, a_pos bigint"
    for algorithm in (SV.GALE_SHAPLEY, SV.KIRALY):
        result = SV.solve(spark.createDataFrame(rows, schema), algorithm, small_market=small_market)
        want = {m: simulate(market, algorithm == SV.KIRALY) for m, market in markets.items() if market}
        assert pairs_of(result) == {m: pairs for m, (pairs, _) in want.items() if pairs}
        found = result.bids.select("market_id", "round_no", "proposals", "live_edges", "held_edges").collect()
        assert sorted(map(tuple, found)) == sorted((m, *t) for m, (_, trace) in want.items() for t in trace)


class Killed(Exception):
    pass


@pytest.mark.parametrize("small_market", [0, SV.SMALL_MARKET])
def test_a_solve_killed_at_any_save_continues(spark, monkeypatch, scratch, small_market):
    """Killed before a save, while it is written, and again during recovery."""
    rng = random.Random(5)
    rows = [(m, *r) for m in range(1, 31) for r in random_market(rng, True)]
    schema = "market_id bigint, proposer_id bigint, acceptor_id bigint, p_rank bigint, p_pos bigint, a_rank bigint, a_pos bigint"
    edges = spark.createDataFrame(rows, schema)
    want = SV.solve(edges, SV.KIRALY)
    write = SV._write_save
    for kill_at in range(0, want.rounds + 1, 3):

        def cut_short(spark, state_dir, run, save):
            if save["rounds"] >= kill_at:
                folder = f"{state_dir}/saves/after={save['rounds']:08d}-{run}"
                spark.range(1).selectExpr("'{' AS save").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).text(folder)
                raise Killed
            write(spark, state_dir, run, save)

        state_dir = f"{scratch}/kill-{kill_at}"
        options = {"state_dir": state_dir, "small_market": small_market, "save_every": 2}
        monkeypatch.setattr(SV, "_write_save", cut_short)
        for _ in range(2):
            with pytest.raises(Killed):
                SV.solve_or_resume(edges, **options)
        monkeypatch.setattr(SV, "_write_save", write)
        for _ in range(2):  # starting again after the end changes nothing
            done = SV.solve_or_resume(edges, **options)
            assert pairs_of(done) == pairs_of(want) and done.rounds == want.rounds
            assert sorted(done.trace.collect()) == sorted(want.trace.collect())
        assert done.market_rounds.where("solve_ms > 0").count() == want.market_rounds.count()


def test_rounds_carry_only_the_held_edges_of_matched_proposers(spark, scratch):
    """Everyone gets its first choice at once, so the other nine edges of each list can rest."""
    edges = spark.range(200).selectExpr(
        "1L AS market_id", "id div 10 AS proposer_id", "(id div 10 + id % 10) % 20 AS acceptor_id",
        "id % 10 + 1 AS p_rank", "id % 10 + 1 AS p_pos", "id % 10 + 1 AS a_rank", "id % 10 + 1 AS a_pos",
    )
    for algorithm in SV.ALGORITHMS:
        state = SV._propose(SV._initial_state(edges, ["market_id"]), ["market_id"], algorithm)
        block = SV._Rounds(state, ["market_id"], algorithm, 0, f"{scratch}/{algorithm}")
        block.run()
        assert (block.awake.count(), block.edges, block.bids) == (20, 200, 0)
        assert block.state().count() == 200
