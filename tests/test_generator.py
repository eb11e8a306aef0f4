"""Generated markets: symmetric lists, sound ranks, and the requested density and tie rate."""

import math

from pyspark.sql import functions as F

from tiematch.sources import generate as G


def requests(spark, rows):
    return spark.createDataFrame(
        rows, "request_id bigint, n bigint, pi double, pt double, seed bigint, non_empty boolean, requested_at timestamp"
    )


def test_validation_and_defaults(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    r = requests(spark, [(1, 100, 0.8, None, 42, None, t), (2, 0, 0.5, 0.2, 1, True, t), (3, 10, 1.5, 0.2, 1, True, t),
                         (4, 10, 0.5, -1.0, None, None, t), (1, 100, 0.8, None, 42, None, t)])
    v = {x.request_id: (x.accepted, x.reason, x.eff_pt, x.eff_non_empty, x.has_seed) for x in G.validate_gen_requests(r).collect()}
    assert v == {1: (True, None, 0.2, False, True), 2: (False, "n", 0.2, True, True),
                 3: (False, "pi", 0.2, True, True), 4: (False, "pt", -1.0, False, False)}


def test_market_laws_and_rates(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    r = requests(spark, [(1, 300, 0.8, 0.2, 42, True, t), (2, 60, 0.95, 0.5, 7, True, t), (3, 40, 0.0, 0.0, 3, False, t)])
    m = G.generate_market(G.validate_gen_requests(r).where("accepted")).cache()
    listed = m.where(F.col("candidate_id").isNotNull())
    p = listed.where("side = 'proposer'").select("request_id", F.col("owner_id").alias("a"), F.col("candidate_id").alias("b"))
    a = listed.where("side = 'acceptor'").select("request_id", F.col("candidate_id").alias("a"), F.col("owner_id").alias("b"))
    assert p.exceptAll(a).count() == 0 and a.exceptAll(p).count() == 0
    owners = m.groupBy("request_id", "side").agg(F.countDistinct("owner_id").alias("o")).collect()
    assert {(x.request_id, x.side): x.o for x in owners} == {(1, "proposer"): 300, (1, "acceptor"): 300, (2, "proposer"): 60,
                                                          (2, "acceptor"): 60, (3, "proposer"): 40, (3, "acceptor"): 40}
    # Non-empty requests have no empty list; request 3 lists every pair with no ties.
    assert m.where("candidate_id is null and request_id in (1, 2)").count() == 0
    assert listed.where("request_id = 3").count() == 2 * 40 * 40 and listed.where("request_id = 3 and rank <> pos").count() == 0
    # pos runs 1..k and rank starts at 1, rising by 0 or 1.
    bad = m.where("pos = 1 and rank <> 1").count() + m.where("rank > pos").count()
    assert bad == 0
    n, pi, pt = 300, 0.8, 0.2
    stats = {(x.request_id, x.side): x for x in G.market_stats(m).collect()}
    se_len = math.sqrt(n * pi * (1 - pi) / n)
    for side in ("proposer", "acceptor"):
        assert abs(stats[(1, side)].mean_length - n * (1 - pi)) < 4 * se_len
    non_first = listed.where("request_id = 1 and pos > 1")
    tied = non_first.alias("x").join(
        listed.where("request_id = 1").alias("y"),
        (F.col("x.side") == F.col("y.side")) & (F.col("x.owner_id") == F.col("y.owner_id")) & (F.col("y.pos") == F.col("x.pos") - 1),
    ).where(F.col("x.rank") == F.col("y.rank")).count()
    k = non_first.count()
    assert abs(tied / k - pt) < 4 * math.sqrt(pt * (1 - pt) / k)


def test_same_seed_same_market(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    r = requests(spark, [(1, 50, 0.7, 0.3, 5, False, t)])
    a = G.generate_market(G.validate_gen_requests(r).where("accepted"))
    b = G.generate_market(G.validate_gen_requests(r).where("accepted").repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_add_ties_rate(spark, data_root):
    import os
    from tiematch.plans import list_files
    d = os.path.join(data_root, "sf0.01")
    t = list_files.add_random_ties(spark, d, pt=0.2, seed=9).where("pos is not null")
    prev = t.select("market_id", "side", "owner_id", (F.col("pos") + 1).alias("pos"), F.col("rank").alias("prev_rank"))
    j = t.where("pos > 1").join(prev, ["market_id", "side", "owner_id", "pos"])
    k = j.count()
    share = j.where(F.col("rank") == F.col("prev_rank")).count() / k
    assert abs(share - 0.2) < 4 * math.sqrt(0.2 * 0.8 / k)
    again = list_files.add_random_ties(spark, d, pt=0.2, seed=9).where("pos is not null")
    assert t.exceptAll(again).count() == 0
