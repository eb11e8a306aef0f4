"""The largest one-to-one matching of every market, whatever the ranks.

No stable matching is larger, so it tells how close a solver came to the optimum. Starting
from any matching, each phase searches for augmenting paths: from every unmatched proposer a
tree grows over edges to acceptors and from there back to the proposers that hold them,
one level a step, for all markets at once. An acceptor joins one tree only, so trees never
share a participant, and all the paths that end at an unmatched acceptor can be applied
together, one for each tree. When a phase finds none in a market, none exists, and the market's
matching is the largest (Berge's theorem).

Markets whose edges fit into one task are grouped by Spark and search there, in the same way, one level
a step for all trees. In the larger ones, every level is saved. Acceptors that many proposers reach are reduced to one row per task before
the shuffle; a path is carried along as an array, whose length is the number of levels.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tiematch.operators import augmenting
from tiematch.session import new_work_dir

# Edges of a market that is searched in one task, at about 100 bytes each.
SMALL_MARKET = 20_000_000
TASK_EDGES = 1_000_000  # in a task with many small markets

# Tasks get the code with their work, so workers need not have this package.
cloudpickle.register_pickle_by_value(augmenting)


class _Saved:
    """Tables written under one folder, which is this run's own."""

    def __init__(self, edges: DataFrame):
        self.spark, self.folder, self.n = edges.sparkSession, new_work_dir(edges.sparkSession, "max-matching"), 0

    def __call__(self, df: DataFrame, **counts) -> tuple[DataFrame, dict]:
        self.n += 1
        path, seen = f"{self.folder}/{self.n:06d}", Observation()
        df.observe(seen, F.count("*").alias("rows"), *[c.alias(k) for k, c in counts.items()]).write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), seen.get


def _search(edges: DataFrame, pairs: DataFrame, roots: DataFrame, keys: list[str], save: _Saved) -> DataFrame | None:
    """Pairs of disjoint augmenting paths from ``roots``, or None if there is no path."""
    path = "array<struct<proposer_id: bigint, acceptor_id: bigint>>"
    frontier = roots.select(*keys, "proposer_id", F.col("proposer_id").alias("root"), F.array().cast(path).alias("path"))
    holders = pairs.select(*keys, "acceptor_id", F.col("proposer_id").alias("holder"))
    levels, ends = [], []
    while True:
        step = F.struct("root", F.concat("path", F.array(F.struct("proposer_id", "acceptor_id"))).alias("path"))
        reached = frontier.join(edges, [*keys, "proposer_id"]).groupBy(*keys, "acceptor_id").agg(
            F.min_by(step, F.struct("root", "proposer_id")).alias("step")
        )
        for level in levels:
            reached = reached.join(level.select(*keys, "acceptor_id"), [*keys, "acceptor_id"], "left_anti")
        level = reached.join(holders, [*keys, "acceptor_id"], "left").select(*keys, "acceptor_id", "holder", "step.*")
        level, seen = save(level, held=F.count("holder"))
        levels.append(level)
        if seen["rows"] > seen["held"]:
            ends.append(level.where("holder IS NULL").select(*keys, "root", "path"))
        if not seen["held"]:
            break
        frontier = level.where("holder IS NOT NULL").select(*keys, F.col("holder").alias("proposer_id"), "root", "path")
        if ends:  # trees that have their path need not grow
            frontier = frontier.join(reduce(DataFrame.unionByName, ends), [*keys, "root"], "left_anti")
    if not ends:
        return None
    best = reduce(DataFrame.unionByName, ends).groupBy(*keys, "root").agg(F.min_by("path", F.struct(F.size("path"), "path")).alias("path"))
    return best.select(*keys, F.inline("path"))


def _by_levels(edges: DataFrame, pairs: DataFrame, keys: list[str], save: _Saved) -> DataFrame:
    """The largest matchings of markets of any size, each level of the search distributed."""
    open_markets = edges.select(*keys).distinct()
    while True:
        proposers = edges.select(*keys, "proposer_id").distinct().join(open_markets, keys, "left_semi")
        roots, seen = save(proposers.join(pairs, [*keys, "proposer_id"], "left_anti"))
        found = _search(edges, pairs, roots, keys, save) if seen["rows"] else None
        if found is None:
            return pairs
        found, _ = save(found)
        pairs, _ = save(pairs.join(found, [*keys, "proposer_id"], "left_anti").unionByName(found))
        open_markets = found.select(*keys).distinct()


def maximum_matching(
    edges: DataFrame, pairs: DataFrame, keys: Sequence[str] = ("market_id",), small_market: int = SMALL_MARKET
) -> DataFrame:
    """A largest matching of every market: keys..., proposer_id, acceptor_id.

    ``pairs`` is a one-to-one matching over ``edges`` to start from; the closer it is, the
    fewer phases follow. Markets with at most ``small_market`` edges are searched in one task each.
    """
    keys, save = list(keys), _Saved(edges)
    pair = [*keys, "proposer_id", "acceptor_id"]
    # Both as rows of one table, so that they meet without a join.
    both = edges.select(*pair, F.lit(False).alias("held")).unionByName(pairs.select(*pair, F.lit(True).alias("held")))
    both, seen = save(both)
    sizes = both.groupBy(*keys).agg(F.count_if(~F.col("held")).alias("n"))
    sizes, large = save(sizes.where(F.col("n") > small_market))
    small = both
    if large["rows"]:
        small = both.join(F.broadcast(sizes), keys, "left_anti")
        both = both.join(F.broadcast(sizes.select(*keys)), keys)
    tasks = max(4 * edges.sparkSession.sparkContext.defaultParallelism, seen["rows"] // TASK_EDGES)
    small = small.repartition(tasks, *keys).groupBy(*keys)
    found, _ = save(small.applyInArrow(augmenting.largest_of_market(keys), edges.select(*pair).schema))
    if not large["rows"]:
        return found
    held = both.where("held").select(*pair)
    return found.unionByName(_by_levels(both.where("NOT held").select(*pair), held, keys, save))
