"""Jobs over scored preference rows (the ``pref_scores`` table).

Proposers are the owners of side ``proposer`` and acceptors those of side
``acceptor`` of the same market. Scores become ranked lists (latest score per
entry, higher is better, equal scores tie); the solvers run on the pairs that
list each other. Every market is solved whole, the largest one included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiematch.operators import prefs as P
from tiematch.operators import solvers as SV
from tiematch.operators.audit import blocking_pairs_of_solution, verify_solution
from tiematch.operators.max_matching import maximum_matching
from tiematch.session import new_work_dir, read_table, saved
from tiematch.sources import scores as S

KEYS = ["market_id"]


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pref_scores")


def ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rank_scores(load(spark, data_dir))


def edges_of(ranked_df: DataFrame) -> DataFrame:
    """Mutual edges of every scored market."""
    return P.mutual_edges(S.side(ranked_df, S.PROPOSER), S.side(ranked_df, S.ACCEPTOR), KEYS)


def side_roster(scores: DataFrame, side: str, id_col: str) -> DataFrame:
    """Roster owners of one side: market_id, <id_col>."""
    return (
        scores.where(F.col("side") == side)
        .select("market_id", F.col("owner_id").alias(id_col))
        .distinct()
    )


def solve_scored(spark: SparkSession, data_dir: str, algorithm: str, **kw) -> SV.MatchResult:
    """Solve every scored market; the result reports every roster proposer."""
    scores = load(spark, data_dir)
    return SV.solve(
        edges_of(S.rank_scores(scores)),
        algorithm,
        keys=KEYS,
        roster=side_roster(scores, S.PROPOSER, "proposer_id"),
        **kw,
    )


# --- ranking and profiling -------------------------------------------------


def rank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked lists per owner from the latest score of every entry."""
    return ranked(spark, data_dir)


def current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current score of every entry, applying scored rows as order-free upserts."""
    return S.current_scores(load(spark, data_dir))


def scored_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that list each other in each scored market, with both sides' rank and pos."""
    return edges_of(ranked(spark, data_dir))


def one_sided_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries the named candidate does not return; no solver can use them."""
    return P.one_sided(ranked(spark, data_dir), KEYS, "side")


def mirror_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptor-side lists rebuilt from the proposers' lists."""
    r = ranked(spark, data_dir)
    return P.mirror(S.side(r, S.PROPOSER), KEYS)


def prefs_to_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested list per roster owner, best first (empty array for no entries)."""
    return P.to_lists(ranked(spark, data_dir), ["market_id", "side"])


def list_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many owners have each list length, per market and side (0 included)."""
    lengths = P.list_lengths(ranked(spark, data_dir), ["market_id", "side"])
    return lengths.groupBy("market_id", "side", "length").agg(F.count("*").alias("owners"))


def acceptor_popularity(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` candidates per market listed by most proposers, with first choices.

    Counting is one aggregation keyed by (market, candidate), combined map-side,
    so a hugely popular acceptor costs one partial row per task.
    """
    r = S.side(ranked(spark, data_dir), S.PROPOSER).where(F.col("candidate_id").isNotNull())
    # Entries are unique per (owner, candidate), so counting rows counts distinct proposers.
    counts = r.groupBy("market_id", F.col("candidate_id").alias("acceptor_id")).agg(
        F.count("*").alias("proposers"),
        F.count_if(F.col("rank") == 1).alias("first_choices"),
    )
    w = Window.partitionBy("market_id").orderBy(F.desc("proposers"), "acceptor_id")
    return (
        counts.withColumn("popularity_rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("popularity_rank") <= top)
        .select("market_id", "popularity_rank", "acceptor_id", "proposers", "first_choices")
    )


# --- solvers ---------------------------------------------------------------


def gale_shapley_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every roster proposer with its Gale-Shapley partner, or NULL."""
    return solve_scored(spark, data_dir, SV.GALE_SHAPLEY).assignments


def gale_shapley_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs of the Gale-Shapley matching of every scored market."""
    return solve_scored(spark, data_dir, SV.GALE_SHAPLEY).pairs


def kiraly_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every roster proposer with its partner in Kiraly's 2/3-approximate matching."""
    return solve_scored(spark, data_dir, SV.KIRALY).assignments


def kiraly_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs of Kiraly's matching of every scored market."""
    return solve_scored(spark, data_dir, SV.KIRALY).pairs


def approx_max_stable_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable matching per market of at least 2/3 the largest stable size (Kiraly's)."""
    return kiraly_pairs(spark, data_dir)


def _limited(spark: SparkSession, data_dir: str, algorithm: str, max_rounds: int) -> DataFrame:
    res = solve_scored(spark, data_dir, algorithm, max_rounds=max_rounds)
    conv = res.market_converged
    return res.assignments.join(conv, KEYS, "left").select(
        "market_id",
        "proposer_id",
        "acceptor_id",
        F.coalesce(F.col("converged"), F.lit(True)).alias("converged"),
    )


def gale_shapley_limited(spark: SparkSession, data_dir: str, max_rounds: int = 2) -> DataFrame:
    """The tentative Gale-Shapley assignment after ``max_rounds`` rounds, with ``converged``."""
    return _limited(spark, data_dir, SV.GALE_SHAPLEY, max_rounds)


def kiraly_limited(spark: SparkSession, data_dir: str, max_rounds: int = 2) -> DataFrame:
    """The tentative Kiraly assignment after ``max_rounds`` rounds, with ``converged``."""
    return _limited(spark, data_dir, SV.KIRALY, max_rounds)


def gale_shapley_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and round: proposals and the free proposers still able to propose."""
    return solve_scored(spark, data_dir, SV.GALE_SHAPLEY).trace


def kiraly_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and round of Kiraly's solver: proposals and active free proposers."""
    return solve_scored(spark, data_dir, SV.KIRALY).trace


def solver_round_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and round of Kiraly's solver: the edges still live and the share of edges held."""
    return solve_scored(spark, data_dir, SV.KIRALY).profile


def matching_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster sizes, matched proposers and the matched share per market (Kiraly)."""
    scores = load(spark, data_dir)
    res = solve_scored(spark, data_dir, SV.KIRALY)
    props = side_roster(scores, S.PROPOSER, "owner_id").groupBy("market_id").agg(F.count("*").alias("proposers"))
    accs = side_roster(scores, S.ACCEPTOR, "owner_id").groupBy("market_id").agg(F.count("*").alias("acceptors"))
    matched = res.pairs.groupBy("market_id").agg(F.count("*").alias("m"))
    out = props.join(accs, "market_id", "left").join(matched, "market_id", "left")
    acc = F.coalesce(F.col("acceptors"), F.lit(0)).cast("bigint")
    m = F.coalesce(F.col("m"), F.lit(0)).cast("bigint")
    small = F.least(F.col("proposers"), acc)
    return out.select(
        "market_id",
        F.col("proposers").cast("bigint").alias("proposers"),
        acc.alias("acceptors"),
        m.alias("matched"),
        F.when(small > 0, m / small).cast("double").alias("share"),
    )


def matching_size_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kiraly's matching size per market against the largest one-to-one matching its edges allow."""
    edges = saved(edges_of(ranked(spark, data_dir)), "edges")
    pairs = SV.solve(edges, SV.KIRALY, keys=KEYS).pairs
    largest = maximum_matching(edges, pairs, KEYS)
    size = pairs.groupBy("market_id").agg(F.count("*").alias("size"))
    ceiling = largest.groupBy("market_id").agg(F.count("*").alias("ceiling"))
    return size.join(ceiling, "market_id").select(
        "market_id",
        "size",
        "ceiling",
        (F.col("size") / F.col("ceiling")).alias("quality"),
        (F.col("size") == F.col("ceiling")).alias("optimal"),
    )


def compare_solvers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gale-Shapley against Kiraly per market with edges: sizes, rounds and the gain."""
    scores = load(spark, data_dir)
    edges = edges_of(S.rank_scores(scores))
    edges = saved(edges, "edges")
    gs = SV.solve(edges, SV.GALE_SHAPLEY, keys=KEYS)
    ki = SV.solve(edges, SV.KIRALY, keys=KEYS)
    n_edges = edges.groupBy("market_id").agg(F.count("*").alias("edges"))

    def size(res, name):
        return res.pairs.groupBy("market_id").agg(F.count("*").alias(name))

    def rounds(res, name):
        return res.trace.groupBy("market_id").agg(F.count("*").alias(name))

    out = n_edges
    for t in (size(gs, "gs_size"), rounds(gs, "gs_rounds"), size(ki, "kiraly_size"), rounds(ki, "kiraly_rounds")):
        out = out.join(t, "market_id", "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("gs_size", "gs_rounds", "kiraly_size", "kiraly_rounds")}
    return out.select(
        "market_id",
        F.col("edges").cast("bigint").alias("edges"),
        z["gs_size"].alias("gs_size"),
        z["gs_rounds"].alias("gs_rounds"),
        z["kiraly_size"].alias("kiraly_size"),
        z["kiraly_rounds"].alias("kiraly_rounds"),
        (z["kiraly_size"] - z["gs_size"]).alias("gain"),
    )


def partner_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Participants whose partner differs between two matchings (market_id, proposer_id, acceptor_id).

    ``change`` is gained, lost or moved; who has no partner before and after, or the same one, gives no row.
    """

    def partners(pairs: DataFrame, name: str) -> DataFrame:
        side = lambda s, owner, partner: pairs.select(
            "market_id", F.lit(s).alias("side"), F.col(owner).alias("owner_id"), F.col(partner).alias(name)
        )
        return side(S.PROPOSER, "proposer_id", "acceptor_id").unionByName(side(S.ACCEPTOR, "acceptor_id", "proposer_id"))

    own = ["market_id", "side", "owner_id"]
    both = partners(old, "old_partner_id").join(partners(new, "new_partner_id"), own, "full")
    change = F.when(F.col("old_partner_id").isNull(), "gained").when(F.col("new_partner_id").isNull(), "lost").otherwise("moved")
    same = F.col("old_partner_id").eqNullSafe(F.col("new_partner_id"))
    return both.where(~same).select(*own, "old_partner_id", "new_partner_id", change.alias("change"))


def match_changes(
    spark: SparkSession, data_dir: str, since: str = "2026-07-01 00:00:00 UTC", out_dir: str | None = None
) -> DataFrame:
    """Who has another partner than before the scores recorded from ``since`` on.

    Only markets with such scores are matched twice. The new matching of all markets is written as
    Parquet to ``out_dir``, by default a new folder under the session's checkpoint folder.
    """
    scores = load(spark, data_dir)
    earlier = F.col("recorded_at") < F.lit(since).cast("timestamp")
    changed = scores.where(~earlier).select("market_id").distinct()
    new = SV.solve(edges_of(S.rank_scores(scores)), SV.KIRALY, keys=KEYS).pairs
    out_dir = out_dir or new_work_dir(spark, "matching")
    new.write.mode("errorifexists").parquet(out_dir)
    before = scores.where(earlier).join(changed, "market_id", "left_semi")
    old = SV.solve(edges_of(S.rank_scores(before)), SV.KIRALY, keys=KEYS).pairs
    return partner_changes(old, spark.read.parquet(out_dir).join(changed, "market_id", "left_semi"))


def list_extension_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates who would take an unmatched participant at once if it only listed them.

    They list the participant, are not listed by it, and have no partner or a worse-ranked one.
    """
    lists = saved(ranked(spark, data_dir), "ranked-lists")  # read five times
    held = SV.solve(edges_of(lists), SV.KIRALY, keys=KEYS).held
    other = F.when(F.col("side") == S.PROPOSER, S.ACCEPTOR).otherwise(S.PROPOSER)
    side = lambda s, owner, rank: held.select("market_id", F.lit(s).alias("side"), F.col(owner).alias("owner_id"), F.col(rank).alias("held"))
    matched = side(S.PROPOSER, "proposer_id", "p_rank").unionByName(side(S.ACCEPTOR, "acceptor_id", "a_rank"))
    own = ["market_id", "side", "owner_id"]
    unmatched = lists.select(*own).distinct().join(matched, own, "left_anti")
    # Each entry as an offer to the one it names, with what its owner holds now.
    offers = lists.where("candidate_id IS NOT NULL").join(matched, own, "left").where("held IS NULL OR rank < held")
    offers = offers.select(
        "market_id",
        other.alias("side"),
        F.col("candidate_id").alias("owner_id"),
        F.col("owner_id").alias("candidate_id"),
        F.col("rank").alias("candidate_rank"),
        F.col("held").isNull().alias("candidate_free"),
    )
    return offers.join(unmatched, own, "left_semi").join(lists, [*own, "candidate_id"], "left_anti")


def partner_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each side ranks the partner it got in Kiraly's matching."""
    res = solve_scored(spark, data_dir, SV.KIRALY)
    return res.held.select(
        "market_id",
        "proposer_id",
        "acceptor_id",
        "p_rank",
        "a_rank",
        (F.col("p_rank") == 1).alias("p_first"),
        (F.col("a_rank") == 1).alias("a_first"),
    )


def unmatched_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster owners of either side left unmatched by Kiraly, with edges and list length."""
    r = saved(ranked(spark, data_dir), "ranked-lists")
    edges = saved(edges_of(r), "edges")
    res = SV.solve(edges, SV.KIRALY, keys=KEYS)
    pairs = res.pairs
    matched = pairs.select("market_id", F.lit(S.PROPOSER).alias("side"), F.col("proposer_id").alias("owner_id")).unionByName(
        pairs.select("market_id", F.lit(S.ACCEPTOR).alias("side"), F.col("acceptor_id").alias("owner_id"))
    )
    n_edges = edges.select("market_id", F.lit(S.PROPOSER).alias("side"), F.col("proposer_id").alias("owner_id")).unionByName(
        edges.select("market_id", F.lit(S.ACCEPTOR).alias("side"), F.col("acceptor_id").alias("owner_id"))
    ).groupBy("market_id", "side", "owner_id").agg(F.count("*").alias("edges"))
    lengths = r.groupBy("market_id", "side", "owner_id").agg(F.count("candidate_id").alias("list_length"))
    own = ["market_id", "side", "owner_id"]
    return (
        lengths.join(matched, own, "left_anti")
        .join(n_edges, own, "left")
        .select(*own, F.coalesce(F.col("edges"), F.lit(0)).cast("bigint").alias("edges"), F.col("list_length").cast("bigint"))
    )


def acceptors_propose_gale_shapley(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gale-Shapley with acceptors proposing: the acceptor-optimal side of the market."""
    scores = load(spark, data_dir)
    swapped = SV.swap_sides(edges_of(S.rank_scores(scores)), KEYS)
    res = SV.solve(
        swapped, SV.GALE_SHAPLEY, keys=KEYS, roster=side_roster(scores, S.ACCEPTOR, "proposer_id")
    )
    return res.assignments.select(
        "market_id",
        F.col("proposer_id").alias("acceptor_id"),
        F.col("acceptor_id").alias("proposer_id"),
    )


def blocking_pairs_after_rounds(spark: SparkSession, data_dir: str, max_rounds: int = 1) -> DataFrame:
    """Blocking pairs of Gale-Shapley's tentative matching after ``max_rounds`` rounds."""
    scores = load(spark, data_dir)
    edges = edges_of(S.rank_scores(scores))
    res = SV.solve(edges, SV.GALE_SHAPLEY, keys=KEYS, max_rounds=max_rounds)
    return blocking_pairs_of_solution(res.pairs, edges, KEYS)


def _resume(spark: SparkSession, data_dir: str, algorithm: str, k: int) -> DataFrame:
    scores = load(spark, data_dir)
    roster = side_roster(scores, S.PROPOSER, "proposer_id")
    state_dir = new_work_dir(spark, f"resumable-{algorithm}")
    SV.solve(edges_of(S.rank_scores(scores)), algorithm, keys=KEYS, max_rounds=k, state_dir=state_dir)
    # A later job picks the saved state up again; nothing is carried over in memory.
    res = SV.resume(spark, state_dir, roster=roster)
    return res.assignments.join(res.market_rounds, KEYS, "left").select(
        "market_id",
        "proposer_id",
        "acceptor_id",
        F.coalesce(F.col("rounds"), F.lit(0)).cast("bigint").alias("rounds_total"),
    )


def resume_gale_shapley(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Gale-Shapley stopped after ``k`` rounds and resumed from its saved state."""
    return _resume(spark, data_dir, SV.GALE_SHAPLEY, k)


def resume_kiraly(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Kiraly's solver stopped after ``k`` rounds and resumed, both passes intact."""
    return _resume(spark, data_dir, SV.KIRALY, k)


def match_scored_markets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, algorithm: str = SV.GALE_SHAPLEY
) -> DataFrame:
    """Rank, join and match every scored market; optionally write the pairs as a table.

    Returns the pairs. With ``out_dir``, writes ``pairs`` (Parquet) and ``report``
    (size, rounds and blocking pairs per market) under it.
    """
    scores = load(spark, data_dir)
    edges = edges_of(S.rank_scores(scores))
    res = SV.solve(edges, algorithm, keys=KEYS)
    if out_dir:
        res.pairs.write.mode("errorifexists").parquet(f"{out_dir}/pairs")
        report = verify_solution(res.pairs, edges, KEYS).join(res.market_rounds, KEYS, "left")
        report.write.mode("errorifexists").parquet(f"{out_dir}/report")
    return res.pairs
