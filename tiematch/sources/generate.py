"""Random markets with incomplete lists and ties, generated as distributed DataFrames.

A request asks for ``n`` proposers and ``n`` acceptors; each pair is listed with
chance ``1 - pi`` independently (by both sides, so the lists are symmetric),
list order is random on each side, and each entry after the first ties with the
one before with chance ``pt``. Draws come from :func:`tiematch.functions.uniform`
keyed by the request's seed, so the same request gives the same rows on every
run and every task retry.

The listed pairs are found by geometric skips: for each proposer, the gap to the
next listed acceptor is geometric with parameter ``1 - pi``. The work is linear in
the number of listed pairs rather than in ``n * n``, and never enumerates all
pairs of a market. Each proposer draws a batch of gaps large enough to reach
``n`` with overwhelming probability; any proposer that falls short continues with
another batch, so the result is exact and uncapped.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiematch.functions.draws import uniform
from tiematch.operators.prefs import add_ties

DEFAULT_PT = 0.2
# Participants per task when rosters are expanded; bounds any one task's output.
ROSTER_CHUNK = 10_000


def validate_gen_requests(requests: DataFrame) -> DataFrame:
    """Accept or reject each distinct request, applying defaults.

    Columns: request_id, accepted, reason ('n', 'pi', 'pt' or NULL), eff_pt,
    eff_non_empty, has_seed, expected_entries (n * n * (1 - pi) when accepted),
    plus n, pi and seed for the generator.
    """
    r = requests.dropDuplicates(["request_id"])
    def outside(c):
        return c.isNaN() | (c < 0) | (c > 1)

    reason = (
        F.when(F.col("n") < 1, F.lit("n"))
        .when(outside(F.col("pi")), F.lit("pi"))
        .when(F.col("pt").isNotNull() & outside(F.col("pt")), F.lit("pt"))
    )
    r = r.select(
        "request_id",
        "n",
        "pi",
        "seed",
        reason.alias("reason"),
        F.coalesce(F.col("pt"), F.lit(DEFAULT_PT)).cast("double").alias("eff_pt"),
        F.coalesce(F.col("non_empty"), F.lit(False)).alias("eff_non_empty"),
        F.col("seed").isNotNull().alias("has_seed"),
    )
    return r.select(
        "request_id",
        F.col("reason").isNull().alias("accepted"),
        "reason",
        "eff_pt",
        "eff_non_empty",
        "has_seed",
        F.when(F.col("reason").isNull(), F.col("n").cast("double") * F.col("n") * (1 - F.col("pi")))
        .cast("double")
        .alias("expected_entries"),
        "n",
        "pi",
        "seed",
    )


def _roster(req: DataFrame) -> DataFrame:
    """request columns + owner_id 1..n, expanded in chunks so no task builds a whole roster."""
    chunks = req.select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / ROSTER_CHUNK))).alias("chunk")
    ).repartition("request_id", "chunk")
    lo = F.col("chunk") * ROSTER_CHUNK + 1
    hi = F.least(F.col("n"), (F.col("chunk") + 1) * ROSTER_CHUNK)
    return chunks.select("*", F.explode(F.sequence(lo, hi)).alias("owner_id")).drop("chunk")


def _batch_size(n: DataFrame) -> F.Column:
    mu = F.col("n") * (1 - F.col("pi"))
    sd = F.sqrt(F.col("n") * F.col("pi") * (1 - F.col("pi")))
    return F.ceil(mu + 8 * sd + 16).cast("int")


def _gap_pairs(props: DataFrame, start_col: str, batch_no: int) -> DataFrame:
    """Listed positions for one batch of geometric gaps per proposer.

    ``props`` has request columns, owner_id and ``start`` (last position reached).
    Returns request_id, owner_id, position, and the final position of the batch.
    """
    j = props.select("*", F.explode(F.sequence(F.lit(1), _batch_size(props))).alias("j"))
    u = uniform(F.col("seed_eff"), F.lit("gap"), F.lit(batch_no), "request_id", "owner_id", "j")
    gap = F.when(F.col("pi") <= 0, F.lit(0)).otherwise(
        F.floor(F.log(1 - u) / F.log(F.col("pi")))
    )
    j = j.withColumn("step", gap + 1)
    w = Window.partitionBy("request_id", "owner_id").orderBy("j").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    j = j.withColumn("position", F.col(start_col) + F.sum("step").over(w))
    return j.withColumn("reach", F.max("position").over(Window.partitionBy("request_id", "owner_id")))


def _listed_pairs(req: DataFrame) -> DataFrame:
    """(request_id, proposer_id, acceptor_id) of every listed pair, exactly."""
    props = _roster(req.where(F.col("pi") < 1)).withColumn("start", F.lit(0).cast("bigint"))
    found = []
    batch = 0
    while True:
        j = _gap_pairs(props, "start", batch)
        found.append(
            j.where(F.col("position") <= F.col("n")).select(
                "request_id", F.col("owner_id").alias("proposer_id"), F.col("position").alias("acceptor_id")
            )
        )
        short = j.where(F.col("reach") <= F.col("n")).groupBy(
            "request_id", "n", "pi", "seed_eff", "owner_id"
        ).agg(F.max("reach").alias("start"))
        if short.limit(1).count() == 0:
            break
        props = short
        batch += 1
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def generate_market(valid_requests: DataFrame) -> DataFrame:
    """Generate the market of each accepted request.

    ``valid_requests``: request_id, n, pi, eff_pt, eff_non_empty, seed (the output
    of :func:`validate_gen_requests` filtered to accepted rows). A request without
    a seed is seeded by its request_id, so its market is still reproducible.
    Columns: request_id, side, owner_id, candidate_id, rank, pos; every owner 1..n
    of both sides appears, an empty list as one row with NULL candidate.
    """
    req = valid_requests.select(
        "request_id",
        "n",
        "pi",
        F.col("eff_pt").alias("pt"),
        F.col("eff_non_empty").alias("non_empty"),
        F.coalesce(F.col("seed"), F.col("request_id")).alias("seed_eff"),
    )
    pairs = _listed_pairs(req.select("request_id", "n", "pi", "seed_eff"))
    pairs = _fill_empty(req, pairs)
    info = req.select("request_id", "n", "pt", "seed_eff")
    p_side = pairs.select(
        "request_id", F.lit("proposer").alias("side"),
        F.col("proposer_id").alias("owner_id"), F.col("acceptor_id").alias("candidate_id"),
    )
    a_side = pairs.select(
        "request_id", F.lit("acceptor").alias("side"),
        F.col("acceptor_id").alias("owner_id"), F.col("proposer_id").alias("candidate_id"),
    )
    entries = p_side.unionByName(a_side).join(info, "request_id")
    shuffle = uniform(F.col("seed_eff"), F.lit("order"), "request_id", "side", "owner_id", "candidate_id")
    owner = Window.partitionBy("request_id", "side", "owner_id")
    entries = entries.withColumn("pos", F.row_number().over(owner.orderBy(shuffle, "candidate_id")).cast("bigint"))
    entries = add_ties(entries, ["request_id", "side"], F.col("pt"), F.col("seed_eff"))
    roster = _roster(req.select("request_id", "n"))
    roster = roster.select(
        "request_id", "owner_id", F.explode(F.array(F.lit("proposer"), F.lit("acceptor"))).alias("side")
    )
    listed_owners = entries.select("request_id", "side", "owner_id").distinct()
    empty = roster.join(listed_owners, ["request_id", "side", "owner_id"], "left_anti").select(
        "request_id", "side", "owner_id",
        F.lit(None).cast("bigint").alias("candidate_id"),
        F.lit(None).cast("bigint").alias("rank"),
        F.lit(None).cast("bigint").alias("pos"),
    )
    return entries.select("request_id", "side", "owner_id", "candidate_id", "rank", "pos").unionByName(empty)


def _fill_empty(req: DataFrame, pairs: DataFrame) -> DataFrame:
    """For requests with non_empty, give every empty list one random partner (both sides)."""
    ne = req.where("non_empty").select("request_id", "n", "seed_eff")
    props = _roster(ne)

    def pick(side, key):
        u = uniform(F.col("seed_eff"), F.lit("fill"), F.lit(side), "request_id", key)
        return (F.floor(u * F.col("n")) + 1).cast("bigint")

    lonely_p = props.join(
        pairs.select("request_id", F.col("proposer_id").alias("owner_id")).distinct(),
        ["request_id", "owner_id"], "left_anti",
    ).select("request_id", F.col("owner_id").alias("proposer_id"), pick("proposer", "owner_id").alias("acceptor_id"))
    pairs = pairs.unionByName(lonely_p)
    lonely_a = props.join(
        pairs.select("request_id", F.col("acceptor_id").alias("owner_id")).distinct(),
        ["request_id", "owner_id"], "left_anti",
    ).select("request_id", pick("acceptor", "owner_id").alias("proposer_id"), F.col("owner_id").alias("acceptor_id"))
    return pairs.unionByName(lonely_a)


def market_stats(market: DataFrame) -> DataFrame:
    """Per request and side: owners, mean_length, mean_ties."""
    per_owner = market.groupBy("request_id", "side", "owner_id").agg(
        F.count("candidate_id").alias("len"), F.count_distinct("rank").alias("ranks")
    )
    return per_owner.groupBy("request_id", "side").agg(
        F.count("*").alias("owners"),
        F.avg("len").cast("double").alias("mean_length"),
        F.avg(F.col("len") - F.col("ranks")).cast("double").alias("mean_ties"),
    )


def expected_batch(n: int, pi: float) -> int:
    """Gap draws per proposer in the first batch (mirrors :func:`_batch_size`)."""
    return math.ceil(n * (1 - pi) + 8 * math.sqrt(n * pi * (1 - pi)) + 16)
