"""Stable matching with ties and incomplete lists, as synchronous proposal rounds.

Both solvers work on an ``edges`` table (pairs that list each other, with each
side's rank and position) and solve every market in it at once: all proposers
bid, all acceptors choose, all proposers update. The state is the edge table
plus two columns, ``held`` and ``struck``; a round is a handful of DataFrame
steps, and nothing is solved on the driver or inside one task.

One round, for either algorithm:

1. *Acceptors choose.* Among each acceptor's bidding or held edges the best one
   by the algorithm's order wins. This is a ``groupBy`` with plain minima,
   which combines map-side, so an acceptor that draws a third of all bids still
   sends one partial row per task; the winner is joined back on the acceptor key
   (broadcast when Spark's size check allows, else a skew-split sort-merge join).
2. *Dead edges are dropped* (edges that can never bid again), so late rounds
   scan less.
3. *Displaced proposers wake up.* Who holds a certain edge needs the rest of its list only
   when it loses that edge. Until then the list lies in a folder of its own and rounds carry the
   held edge alone, so that a round costs the matched pairs and the lists of those still bidding.
4. *Proposers pick their next bid* with windows partitioned by proposer. A
   proposer's list is bounded by its length, so these windows do not skew.
5. The new state is written as Parquet under the session's checkpoint folder and
   read back. That cuts lineage (a lost executor costs one round, not the whole
   solve) and gives the next round true statistics.

Rounds run in blocks. After each block, markets without bids leave, and markets whose live
edges fit into one task run the next block's rounds there (``small_markets``), because late
rounds move too few proposers to be worth a job each. Every block ends with a save: a
small manifest, written last, names the folders that hold the state. A solve that was killed,
even while it was recovering, continues from the last complete save; every start writes to
folders of its own, so what a killed one left behind is never read.

Gale-Shapley: an edge bids when its proposer holds nothing, it is not struck,
and it is the proposer's first such edge by ``p_pos``. The acceptor keeps the
first of its bidding or held edges by ``(a_rank, held first, a_pos)``; every
other one is struck.

Kiraly's 2/3-approximation: ``taken`` means the edge's acceptor holds an edge;
a held edge is ``uncertain`` while its proposer has another edge of the same
``p_rank`` whose acceptor is not taken. An edge bids when its proposer holds
nothing, ``struck < 2`` (two passes over the list), and it is the proposer's first
edge by ``(struck, p_rank, not taken first, p_pos)``. The acceptor keeps the first
of its bidding or held edges by ``(certain first, a_rank, struck desc, held
first, a_pos)``; a loser's ``struck`` rises by one when the acceptor was taken at
the start of the round and the loser was not uncertain.

Every ordering is total, so results do not depend on partitioning or input order.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tiematch.operators import small_markets
from tiematch.session import folders_with, new_work_dir, remove_folder

GALE_SHAPLEY = "gale_shapley"
KIRALY = "kiraly"
ALGORITHMS = (GALE_SHAPLEY, KIRALY)

# What a market needs next: nothing, rounds inside one task (from edges or from a packed row), or distributed rounds.
STAGES = ("done", "small", "packed", "large")
SMALL_MARKET = 20_000_000
BLOCK = 20
TASK_EDGES = 1_000_000  # in a task with many small markets
LARGE_BLOCK = 64  # a save brings all lists together again

# Tasks get the code with their work, so workers need not have this package.
cloudpickle.register_pickle_by_value(small_markets)

EDGE_COLS = ["proposer_id", "acceptor_id", "p_rank", "p_pos", "a_rank", "a_pos"]


# ---------------------------------------------------------------------------
# One round, as DataFrame steps


def _initial_state(edges: DataFrame, keys: list[str]) -> DataFrame:
    return edges.select(
        *keys,
        *[F.col(c).cast("bigint").alias(c) for c in EDGE_COLS],
        F.lit(False).alias("held"),
        F.lit(0).cast("int").alias("struck"),
        F.lit(False).alias("taken"),
    )


def _winner_sql(view: str, k: str, algorithm: str) -> str:
    """Per acceptor, the ``a_pos`` of its best edge in play, as ``win_pos``.

    Gale-Shapley prefers (a_rank, held first, a_pos); Kiraly prefers (certain
    first, a_rank, later pass first, held first, a_pos). Edges in play fall into
    three kinds: the held edge, and the bids of either pass. Rank never falls as
    position rises, so the minima of both belong to the kind's best edge; they are
    plain numbers, which a hash aggregate combines before the shuffle. Only the
    three best edges are then compared.
    """
    kinds = {"held": "held", "first": "bid AND struck = 0", "second": "bid AND struck = 1"}
    minima = ", ".join(
        f"min(CASE WHEN {test} THEN {c} END) AS {kind}_{c}" for kind, test in kinds.items() for c in ("a_rank", "a_pos")
    )
    kiraly = algorithm == KIRALY

    def best(kind: str, uncertain: str, later: str) -> str:
        order = f"{uncertain} AS u, {kind}_a_rank AS r, {later} AS s" if kiraly else f"{kind}_a_rank AS r"
        return f"IF({kind}_a_pos IS NULL, NULL, struct({order}, {kind != 'held'} AS n, {kind}_a_pos AS p))"

    held, first, second = best("held", "unsure", "-passes"), best("first", "false", "0"), best("second", "false", "-1")
    return f"""
      SELECT {k}, acceptor_id, least({held}, {first}, {second}).p AS win_pos
      FROM (
        SELECT {k}, acceptor_id, {minima}, max(held AND uncertain) AS unsure, max(IF(held, struck, 0)) AS passes
        FROM {view} WHERE bid OR held GROUP BY {k}, acceptor_id
      )"""


def _choose_sql(view: str, keys: list[str], algorithm: str) -> str:
    """Acceptors choose: the state after it, with dead edges and without the coming bids."""
    k = ", ".join(keys)
    kk = " AND ".join(f"s.{c} <=> w.{c}" for c in keys)
    ks = ", ".join(f"s.{c}" for c in keys)
    strike = "in_play AND NOT win" + (" AND taken AND NOT uncertain" if algorithm == KIRALY else "")
    return f"""
      SELECT {k}, proposer_id, acceptor_id, p_rank, p_pos, a_rank, a_pos,
             win AS held, struck + CAST({strike} AS INT) AS struck, win_pos IS NOT NULL AS taken, asleep_since, asleep
      FROM (
        SELECT {ks}, s.proposer_id, s.acceptor_id, s.p_rank, s.p_pos, s.a_rank, s.a_pos, s.asleep_since, s.asleep,
               s.struck, s.taken, s.uncertain, w.win_pos, (s.bid OR s.held) AS in_play,
               coalesce((s.bid OR s.held) AND s.a_pos = w.win_pos, false) AS win
        FROM {view} s LEFT JOIN ({_winner_sql(view, k, algorithm)}) w ON {kk} AND s.acceptor_id = w.acceptor_id
      )"""


def _propose_sql(source: str, keys: list[str], algorithm: str, more: str = "") -> str:
    """Add ``uncertain`` and ``bid`` for the coming round to a state without them; ``more`` columns are kept."""
    k = ", ".join(keys)
    prop = f"PARTITION BY {k}, proposer_id"
    cols = f"{k}, proposer_id, acceptor_id, p_rank, p_pos, a_rank, a_pos, held, struck, taken{more}"
    if algorithm == GALE_SHAPLEY:
        return f"""
        SELECT {cols}, false AS uncertain,
               NOT bool_or(held) OVER ({prop}) AND p_pos = min(p_pos) OVER ({prop}) AS bid
        FROM {source}"""
    order = "ORDER BY struck, p_rank, taken, p_pos"
    return f"""
        SELECT {cols},
               held AND bool_or(NOT taken) OVER ({prop}, p_rank) AS uncertain,
               NOT bool_or(held) OVER ({prop}) AND struck < 2
                 AND row_number() OVER ({prop} {order}) = 1 AS bid
        FROM {source}"""


def _sleep_sql(source: str, keys: list[str], k: int) -> str:
    """Mark edges that rounds from ``k`` on need not carry, as ``resting``.

    These are the other edges of proposers that hold a certain edge, which notes their number as
    ``asleep`` and the round as ``asleep_since``.
    """
    prop = f"PARTITION BY {', '.join(keys)}, proposer_id"
    falls = "settled AND asleep_since IS NULL"
    return f"""
      SELECT * EXCEPT (settled, others, asleep_since, asleep), settled AND NOT held AS resting,
             IF({falls}, {k}, asleep_since) AS asleep_since, IF({falls} AND held, others, asleep) AS asleep
      FROM (
        SELECT *, bool_or(held AND NOT uncertain) OVER ({prop}) AS settled, count(*) OVER ({prop}) - 1 AS others
        FROM {source}
      )"""


def _propose(state: DataFrame, keys: list[str], algorithm: str) -> DataFrame:
    """Add ``bid`` (and ``uncertain``) for the coming round from the state at its start."""
    return state.sparkSession.sql(_propose_sql("{state}", keys, algorithm), state=state)


def _all_awake(state: DataFrame) -> DataFrame:
    return state.withColumns({"asleep_since": F.lit(None).cast("int"), "asleep": F.lit(0).cast("bigint")})


class _Rounds:
    """Distributed rounds from a saved state; tables are written to folders that start with ``path``."""

    def __init__(self, state: DataFrame, keys: list[str], algorithm: str, k: int, path: str):
        self.spark, self.keys, self.algorithm, self.path = state.sparkSession, keys, algorithm, path
        self.columns, self.k, self.own, self.resting = state.columns, k, [], []
        self.awake, self.bids, self.edges = _all_awake(state), None, None
        if k:
            self._put_to_sleep(self.awake)

    def _folder(self, name: str) -> str:
        self.own.append(f"{self.path}-{name}={self.k}")
        return self.own[-1]

    def _put_to_sleep(self, state: DataFrame) -> None:
        """Save the state at the start of round ``k``, resting edges apart."""
        split, seen, path = self.spark.sql(_sleep_sql("{state}", self.keys, self.k), state=state), Observation(), self._folder("round")
        counts = {"bids": F.count_if("bid"), "edges": F.count("*") + F.sum(F.when(~F.col("resting"), F.col("asleep")))}
        counts |= {"resting": F.count_if("resting")}  # these are also counted by the edge held
        split.observe(seen, *[c.alias(n) for n, c in counts.items()]).write.partitionBy("resting").parquet(path)
        self.schema = split.drop("resting").schema
        self.awake = self.spark.read.schema(self.schema).parquet(f"{path}/resting=false")
        if seen.get["resting"]:
            self.resting.append(f"{path}/resting=true")
        self.bids, self.edges = seen.get["bids"], seen.get["edges"] - seen.get["resting"]

    def _rested(self, holders: DataFrame, state: DataFrame) -> DataFrame:
        """The resting edges of sleeping ``holders``, told which acceptors are taken in ``state``."""
        who = [*self.keys, "proposer_id", "asleep_since"]
        edges = self.spark.read.schema(self.schema).parquet(*self.resting).join(holders.select(*who), who, "left_semi")
        taken = state.where("held").select(*self.keys, "acceptor_id", F.lit(True).alias("now_taken"))
        edges = edges.join(taken, [*self.keys, "acceptor_id"], "left")
        return edges.withColumn("taken", F.coalesce("now_taken", F.lit(False))).drop("now_taken")

    def run(self) -> None:
        """One round: acceptors choose, displaced proposers wake up, proposers pick their next bid."""
        chosen = self.spark.sql(_choose_sql("{state}", self.keys, self.algorithm), state=self.awake)
        displaced, seen, path = "asleep_since IS NOT NULL AND NOT held", Observation(), self._folder("chosen")
        chosen.observe(seen, F.count_if(F.expr(displaced)).alias("displaced")).write.parquet(path)
        chosen = state = self.spark.read.schema(chosen.schema).parquet(path)
        if seen.get["displaced"]:
            state = _all_awake(chosen.where(displaced)).unionByName(chosen.where(f"NOT ({displaced})"))
            if self.resting:
                woken = _all_awake(self._rested(chosen.where(displaced), chosen))
                state = state.unionByName(woken.select(*state.columns))
        live = f"{{state}} WHERE struck < {2 if self.algorithm == KIRALY else 1}"
        self.k += 1
        self._put_to_sleep(
            self.spark.sql(_propose_sql(live, self.keys, self.algorithm, ", asleep_since, asleep"), state=state)
        )

    def state(self) -> DataFrame:
        """All live edges."""
        state = self.awake.select(*self.columns)
        if self.resting:
            rested = self._rested(self.awake.where("asleep_since IS NOT NULL"), self.awake)
            state = state.unionByName(rested.select(*self.columns))
        return state


# ---------------------------------------------------------------------------
# Result


@dataclass
class MatchResult:
    """Outcome of a solve. All tables are lazy DataFrames over the saved state.

    ``save`` is the last manifest: the folders of the state and of the rounds' counts, the number
    of ``rounds`` run with at least one bid (over all markets), whether the solve ``converged``
    (no edge would bid any more), and how long each block took.
    """

    spark: SparkSession
    state_dir: str
    save: dict = field(repr=False)
    roster: DataFrame | None = field(default=None, repr=False)

    @property
    def algorithm(self) -> str:
        return self.save["algorithm"]

    @property
    def keys(self) -> list[str]:
        return self.save["keys"]

    @property
    def rounds(self) -> int:
        return self.save["rounds"]

    @property
    def converged(self) -> bool:
        return not _unfinished(self.save)

    def state(self) -> DataFrame:
        """The final edge state: edge columns, held, struck, taken, uncertain, bid.

        Markets in which no edge bids any more keep only the edges that are held."""
        return _read_state(self.spark, self.save, self.save["done"] + self.save["small"] + self.save["large"])

    @property
    def held(self) -> DataFrame:
        """Matched pairs with their edge columns: keys..., proposer_id, acceptor_id, p_rank, ..."""
        return self.state().where("held").select(*self.keys, *EDGE_COLS)

    @property
    def pairs(self) -> DataFrame:
        """Matched pairs only: keys..., proposer_id, acceptor_id."""
        return self.held.select(*self.keys, "proposer_id", "acceptor_id")

    @property
    def assignments(self) -> DataFrame:
        """Every roster proposer with its partner, NULL when unmatched."""
        roster = self.roster
        if roster is None:
            roster = self.state().select(*self.keys, "proposer_id").distinct()
        return roster.select(*self.keys, "proposer_id").distinct().join(
            self.pairs, [*self.keys, "proposer_id"], "left"
        )

    @property
    def market_converged(self) -> DataFrame:
        """Per market with edges: whether no edge would bid from the final state."""
        return self.state().groupBy(*self.keys).agg((~F.bool_or("bid")).alias("converged"))

    @property
    def bids(self) -> DataFrame:
        """Bids per market and round: keys..., round_no, proposals, live_edges, held_edges
        (rounds with bids only), including the bids pending in the final state."""
        pending = _counts({self.rounds: _all_awake(self.state())}, self.keys)
        return reduce(DataFrame.unionByName, map(self.spark.read.schema(pending.schema).parquet, self.save["counts"]), pending)

    @property
    def trace(self) -> DataFrame:
        """Per market and round with a bid: round_no, proposals, active_free_proposers.

        ``active_free_proposers`` counts the proposers that hold nothing after the
        round and would bid in the next one, which is the next round's proposals.
        """
        nxt = Window.partitionBy(*self.keys).orderBy("round_no")
        return self.bids.select(
            *self.keys,
            "round_no",
            "proposals",
            F.coalesce(F.lead("proposals").over(nxt), F.lit(0)).cast("bigint").alias("active_free_proposers"),
        ).where(F.col("round_no") < self.rounds)

    @property
    def profile(self) -> DataFrame:
        """Per market and round with a bid: round_no, live_edges and held_share at its start.

        ``live_edges`` can still bid or be held; ``held_share`` is the part of all the
        market's edges that is held.
        """
        every = F.max("live_edges").over(Window.partitionBy(*self.keys))  # all edges are live in round 0
        return self.bids.select(
            *self.keys, "round_no", "live_edges", (F.col("held_edges") / every).alias("held_share")
        ).where(F.col("round_no") < self.rounds)

    @property
    def market_rounds(self) -> DataFrame:
        """Rounds with at least one bid, and the milliseconds until the block with the last one was
        saved, over all starts of the solve: keys..., rounds, solve_ms."""
        rounds = self.trace.groupBy(*self.keys).agg(F.count("*").alias("rounds"))
        ends, total = [], 0.0
        for first, last, ms in self.save["blocks"]:
            total += ms
            ends.append((first, last, total))
        times = self.spark.createDataFrame(ends, "first bigint, last bigint, solve_ms double")
        in_block = (F.col("rounds") > F.col("first")) & (F.col("rounds") <= F.col("last"))
        return rounds.join(F.broadcast(times), in_block).select(*self.keys, "rounds", "solve_ms")


# ---------------------------------------------------------------------------
# Saves


def _read_state(spark: SparkSession, save: dict, folders: list[str]) -> DataFrame:
    schema = StructType.fromJson(save["schema"])
    frames = [spark.read.schema(schema).parquet(f) for f in folders]
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], schema)


def _unfinished(save: dict) -> list[str]:
    """Folders of markets that go on."""
    return save["small"] + save["packed"] + save["large"]


def _write_save(spark: SparkSession, state_dir: str, run: str, save: dict) -> None:
    """Commit a manifest. Spark marks a folder as complete after all its files, so a save counts or does not."""
    path = f"{state_dir}/saves/after={save['rounds']:08d}-{run}"
    spark.range(1).select(F.lit(json.dumps(save)).alias("save")).coalesce(1).write.mode("errorifexists").text(path)


def last_save(spark: SparkSession, state_dir: str) -> dict | None:
    """The manifest of the last complete save, if there is one."""
    complete = folders_with(spark, f"{state_dir}/saves/*/_SUCCESS")
    return {"packed": []} | json.loads(spark.read.text(max(complete)).first()[0]) if complete else None


def _counts(states: dict[int, DataFrame], keys: list[str]) -> DataFrame:
    """Each market's bids, live and held edges at the start of the given rounds."""
    rounds = [s.select(*keys, "bid", "held", "asleep", F.lit(k).cast("bigint").alias("round_no")) for k, s in states.items()]
    return reduce(DataFrame.union, rounds).groupBy(*keys, "round_no").agg(
        F.count_if("bid").alias("proposals"), F.sum(F.col("asleep") + 1).alias("live_edges"), F.count_if("held").alias("held_edges")
    ).where("proposals > 0")


# ---------------------------------------------------------------------------
# Blocks of rounds


def _write_by_stage(state: DataFrame, path: str, *more: Column) -> tuple[dict[str, str], dict]:
    """Write ``state`` in one folder for each of its stages; returns those that have rows, and what
    was observed: the rows of each stage, and ``more``."""
    seen = Observation("stages")
    counts = [F.count_if(F.col("stage") == s).alias(s) for s in STAGES]
    state.observe(seen, *counts, *more).write.mode("errorifexists").partitionBy("stage").parquet(path)
    return {s: f"{path}/stage={s}" for s in STAGES if seen.get[s]}, seen.get


def _sort_markets(state: DataFrame, awake: DataFrame, keys: list[str], small_market: int, path: str) -> dict[str, str]:
    """Write markets apart by what they need: nothing more, rounds in one task, or distributed rounds.

    Without a bid, a market's state never changes again. The test is an aggregate combined
    map-side, so a huge market costs one partial row per task. ``awake`` has all of it but resting edges.
    """
    stage = F.when(~F.bool_or("bid"), "done").when(F.sum(F.col("asleep") + 1) <= small_market, "small").otherwise("large")
    # One short row per market; a join by sorting would bring a whole market into one task.
    stages = F.broadcast(awake.groupBy(*keys).agg(stage.alias("stage")))
    return _write_by_stage(state.join(stages, keys).where("held OR stage <> 'done'"), path)[0]


def _small_block(
    spark: SparkSession, save: dict, stage: str, k: int, rounds: int | None, pack: bool, path: str
) -> tuple[dict, list[str], int]:
    """Run up to ``rounds`` rounds of small markets (None: all), each inside one task; returns the new
    state, counts and the rounds run. One job does it all, as many short blocks may follow each other."""
    keys, options = save["keys"], (k, rounds, pack)
    edge, packed = StructType.fromJson(save["schema"]), StructField("packed", BinaryType())
    count = [StructField(c, LongType()) for c in small_markets.COUNTS]
    schema = StructType([*edge, StructField("stage", StringType()), packed, *count])
    if stage == "packed":
        state = spark.read.schema(StructType([*edge, packed])).parquet(*save[stage])
        done = state.mapInArrow(small_markets.rounds_of_packed(keys, *options), schema)
    else:
        state = _read_state(spark, save, save[stage])
        # Work follows the bids, not the bytes, so the number of tasks is set here.
        tasks = max(4 * spark.sparkContext.defaultParallelism, state.count() // TASK_EDGES)
        run_rounds = small_markets.rounds_of_market(keys, save["algorithm"] == KIRALY, *options)
        done = state.repartition(tasks, *keys).groupBy(*keys).applyInArrow(run_rounds, schema)
    folders, seen = _write_by_stage(done, path, F.max("round_no").alias("last"))
    if seen["last"] is None:
        return folders, [], 0
    return folders, [f"{path}/stage=counts"], seen["last"] + 1 - k


def _large_block(
    state: DataFrame, keys: list[str], algorithm: str, k: int, rounds: int, small_market: int, path: str
) -> tuple[dict, list[str], int]:
    """Run up to ``rounds`` distributed rounds, fewer when one task can take over; returns the new
    state, counts and the rounds run.

    Every round is written as Parquet and read back. That cuts lineage (a lost executor costs at
    most one round) and gives the next round true size statistics; a checkpoint would carry the
    estimate of the self-join forward and let it grow without bound.
    """
    block, states = _Rounds(state, keys, algorithm, k, path), {}
    while not states or (block.bids and block.edges > small_market and len(states) < rounds):
        states[block.k] = block.awake
        block.run()
    _counts(states, keys).write.parquet(f"{path}-counts")
    folders = _sort_markets(block.state(), block.awake, keys, small_market, path)
    for folder in block.own:
        remove_folder(state.sparkSession, folder)
    return folders, [f"{path}-counts"], len(states)


def _run(
    spark: SparkSession,
    state_dir: str,
    save: dict,
    max_rounds: int | None,
    small_market: int,
    save_every: int | None,
    own: Sequence[str] = (),
) -> dict:
    """Run blocks from a save until no edge bids, or for ``max_rounds`` rounds; returns the last save.

    ``own`` are folders that the caller wrote and the first new save replaces. Once only small markets
    are left, one block runs all their rounds, unless ``save_every`` limits their number.
    """
    run, keys, algorithm = uuid.uuid4().hex[:12], save["keys"], save["algorithm"]
    end = None if max_rounds is None else save["rounds"] + max_rounds
    # A run that ends early leaves edges, so that its state can be read.
    while _unfinished(save) and (end is None or save["rounds"] < end or save["packed"]):
        started, k = time.monotonic(), save["rounds"]
        rounds = save_every or (LARGE_BLOCK if save["large"] else None)
        rounds = rounds if end is None else min(rounds or end, end - k)
        pack = end is None or k + (rounds or 0) < end
        new = save | {"small": [], "packed": [], "large": [], "done": list(save["done"]), "counts": list(save["counts"])}
        results, ran = [], 0
        if save["large"] and rounds != 0:
            state = _read_state(spark, save, save["large"])
            *result, ran = _large_block(state, keys, algorithm, k, rounds, small_market, f"{state_dir}/{run}/large-{k}")
            results.append(result)
            rounds = ran  # all markets are saved after the same round
            pack = end is None or k + ran < end
        elif save["large"]:
            new["large"] = save["large"]
        for stage in ("small", "packed"):
            if save[stage]:
                *result, small_ran = _small_block(spark, save, stage, k, rounds, pack, f"{state_dir}/{run}/{stage}-{k}-{rounds}")
                results.append(result)
                ran = max(ran, small_ran)
        for folders, counts in results:
            new["counts"] += counts
            for stage, folder in folders.items():
                new[stage].append(folder)
        new["rounds"] = k + ran
        new["blocks"] = [*save["blocks"], (k, k + ran, 1000 * (time.monotonic() - started))]
        _write_save(spark, state_dir, run, new)
        for folder in set(own) - set(_unfinished(new)):  # states that the new save replaces
            remove_folder(spark, folder)
        own, save = _unfinished(new), new
    return save


def solve(
    edges: DataFrame,
    algorithm: str = KIRALY,
    keys: Sequence[str] = ("market_id",),
    roster: DataFrame | None = None,
    max_rounds: int | None = None,
    state_dir: str | None = None,
    num_partitions: int | None = None,
    small_market: int = SMALL_MARKET,
    save_every: int | None = None,
) -> MatchResult:
    """Solve every market of ``edges`` with ``algorithm`` ('gale_shapley' or 'kiraly').

    ``edges``: keys..., proposer_id, acceptor_id, p_rank, p_pos, a_rank, a_pos.
    ``roster``: keys..., proposer_id of every proposer to report (default: those
    with edges). ``max_rounds`` stops early (at least 1); the saved state can be
    resumed with :func:`resume`. ``state_dir`` defaults to a fresh folder under
    the session's checkpoint folder. ``num_partitions`` repartitions the edges by
    proposer before the first round. Markets with at most ``small_market`` live
    edges (about 120 bytes each in a task) run their rounds inside one task; 0 distributes all.
    ``save_every`` limits the rounds between two saves.
    """
    if algorithm not in ALGORITHMS:
        raise ValueError(f"unknown algorithm {algorithm!r}; use one of {ALGORITHMS}")
    if max_rounds is not None and max_rounds < 1:
        raise ValueError("max_rounds must be at least 1")
    keys = list(keys)
    spark = edges.sparkSession
    state_dir = state_dir or new_work_dir(spark, f"solve-{algorithm}")
    started, run = time.monotonic(), uuid.uuid4().hex[:12]
    init = _initial_state(edges, keys)
    if num_partitions:
        init = init.repartition(num_partitions, *keys, "proposer_id")
    path, waiting = f"{state_dir}/{run}/edges", {"uncertain": F.lit(False), "bid": F.lit(False)}
    init = init.withColumns(waiting)
    init.write.mode("errorifexists").parquet(path)
    state = spark.read.schema(init.schema).parquet(path)
    largest = state.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if largest <= small_market:  # tasks find the first bids themselves
        folders = {"small": path} if largest else {}
    else:
        first = _propose(state.drop(*waiting), keys, algorithm)
        first.write.mode("errorifexists").parquet(f"{path}-bidding")
        first = spark.read.schema(first.schema).parquet(f"{path}-bidding")
        folders = _sort_markets(first, _all_awake(first), keys, small_market, f"{state_dir}/{run}/start")
        remove_folder(spark, f"{path}-bidding")
    if path not in folders.values():
        remove_folder(spark, path)
    save = {"algorithm": algorithm, "keys": keys, "schema": state.schema.jsonValue(), "rounds": 0, "counts": []}
    save |= {s: [folders[s]] if s in folders else [] for s in STAGES}
    save["blocks"] = [(-1, 0, 1000 * (time.monotonic() - started))]
    _write_save(spark, state_dir, run, save)
    own = _unfinished(save)
    return MatchResult(spark, state_dir, _run(spark, state_dir, save, max_rounds, small_market, save_every, own), roster)


def resume(
    spark: SparkSession,
    state_dir: str,
    max_rounds: int | None = None,
    roster: DataFrame | None = None,
    small_market: int = SMALL_MARKET,
    save_every: int | None = None,
) -> MatchResult:
    """Continue a solve from its last complete save, with ``held`` and ``struck`` intact.

    Saved rounds are not redone, and a solve that had converged is returned as is.
    """
    save = last_save(spark, state_dir)
    if save is None:
        raise ValueError(f"no complete save in {state_dir}")
    return MatchResult(spark, state_dir, _run(spark, state_dir, save, max_rounds, small_market, save_every), roster)


def solve_or_resume(
    edges: DataFrame, state_dir: str, roster: DataFrame | None = None, save_every: int = BLOCK, **options
) -> MatchResult:
    """:func:`resume` if ``state_dir`` has a complete save, else :func:`solve`; for jobs that may be killed."""
    spark = edges.sparkSession
    if last_save(spark, state_dir):
        small_market = options.get("small_market", SMALL_MARKET)
        return resume(spark, state_dir, roster=roster, small_market=small_market, save_every=save_every)
    return solve(edges, state_dir=state_dir, roster=roster, save_every=save_every, **options)


def gale_shapley(edges: DataFrame, **kwargs) -> MatchResult:
    """Proposer-proposing Gale-Shapley; stable, and proposer-optimal without ties."""
    return solve(edges, GALE_SHAPLEY, **kwargs)


def kiraly(edges: DataFrame, **kwargs) -> MatchResult:
    """Kiraly's algorithm: stable and at least 2/3 of the largest stable matching."""
    return solve(edges, KIRALY, **kwargs)


def swap_sides(edges: DataFrame, keys: Sequence[str] = ("market_id",)) -> DataFrame:
    """Edges with the roles exchanged, so that acceptors propose."""
    keys = list(keys)
    return edges.select(
        *keys,
        F.col("acceptor_id").alias("proposer_id"),
        F.col("proposer_id").alias("acceptor_id"),
        F.col("a_rank").alias("p_rank"),
        F.col("a_pos").alias("p_pos"),
        F.col("p_rank").alias("a_rank"),
        F.col("p_pos").alias("a_pos"),
    )
