"""Lists ranked in pieces equal lists ranked in one window each."""

import random

import pytest
from pyspark.sql import functions as F

from tiematch.operators import long_lists
from tiematch.operators.prefs import mirror, rank_prefs

from reference import canon

OWNER = ["market_id", "owner_id"]


@pytest.fixture(scope="module")
def entries(spark):
    """One owner with most entries and few different values, many short lists, missing and zero values."""
    rng = random.Random(8)
    values = [None, -0.0, 0.0, float("nan"), 1.0, 2.5]
    rows = [(1, 7, c, rng.choice(values)) for c in range(4000)]
    rows += [(m, o, c, rng.random()) for m in (1, 2) for o in range(100, 140) for c in range(rng.randint(1, 9))]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "market_id bigint, owner_id bigint, candidate_id bigint, value double")


@pytest.mark.parametrize("descending", [False, True])
def test_pieces_equal_windows(entries, descending):
    pieces = long_lists.rank_in_pieces(entries, OWNER, "value", descending)
    windows = long_lists.rank_in_windows(entries, OWNER, "value", descending)
    assert pieces.columns == windows.columns
    columns = [*OWNER, "candidate_id", "rank", "pos"]
    assert canon(pieces.select(*columns).collect()) == canon(windows.select(*columns).collect())


def test_long_list_is_spread(spark, entries, monkeypatch):
    """The longest list is cut into many pieces, and the operators use them once a list is long."""
    used = []
    whole = long_lists.rank_in_pieces
    monkeypatch.setattr(long_lists, "rank_in_pieces", lambda *a: used.append(a) or whole(*a))
    short = rank_prefs(entries, ["market_id"], "value")
    assert not used
    monkeypatch.setattr(long_lists.has_long_list, "__defaults__", (1000,))
    assert canon(rank_prefs(entries, ["market_id"], "value").collect()) == canon(short.collect())
    named = entries.select("market_id", F.col("candidate_id").alias("owner_id"), F.col("owner_id").alias("candidate_id"))
    back = mirror(named.withColumn("rank", F.lit(1)), ["market_id"]).where("owner_id = 7")
    assert len(used) == 2
    assert sorted(r.pos for r in back.collect()) == list(range(1, 4001))
    assert {r["rank"] for r in back.collect()} == {1}


def test_tasks_follow_the_entries(entries, monkeypatch):
    """A task takes a bounded number of entries, however many there are, and no list is parted."""
    monkeypatch.setattr(long_lists, "TASK_ENTRIES", 100)
    lists, long = long_lists.gather_lists(entries, OWNER)
    assert not long and lists.rdd.getNumPartitions() == entries.count() // 100 + 1
    tasks = lists.withColumn("task", F.spark_partition_id()).groupBy(*OWNER).agg(F.count_distinct("task").alias("tasks"))
    assert {r.tasks for r in tasks.collect()} == {1}


def test_empty_table(entries):
    assert long_lists.rank_in_pieces(entries.limit(0), OWNER, "value").count() == 0
