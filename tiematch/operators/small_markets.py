"""Rounds of markets that are small enough for one task.

Late rounds move few proposers, and a job on the whole cluster for each of them takes
longer than the round itself. Spark groups the edges of such markets, and every task runs
the next rounds of its markets here; only proposers that bid or lose cost work. The
rules are those of the distributed rounds, and so are the results.

A run that is saved every few rounds packs the state of each market into one row in between. The next
rounds then start where the last ones stopped, without a shuffle and without sorting the lists again.
"""

from __future__ import annotations

import pickle
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

COUNTS = ("round_no", "proposals", "live_edges", "held_edges")
USED = ("proposer_id", "acceptor_id", "p_rank", "p_pos", "a_rank", "a_pos", "held", "struck")
ROWS = 100_000  # in a batch of results
PACKED_EDGES = 4_000_000  # of a market in one row, which must fit into memory several times


def narrow(values: np.ndarray) -> np.ndarray:
    """Whole numbers in two or four bytes each, if they all fit."""
    if values.dtype.kind != "i" or not len(values):
        return values
    low, high = values.min(), values.max()
    fit = next(t for t in ("int16", "int32", "int64") if np.iinfo(t).min <= low and high <= np.iinfo(t).max)
    return values.astype(fit) if np.dtype(fit).itemsize < values.itemsize else values


def numbers(values: np.ndarray) -> array:
    """Plain numbers, which Python reads faster from an array of its own."""
    values = np.ascontiguousarray(narrow(values))
    out = array(values.dtype.char if values.itemsize < 8 else "q")
    out.frombytes(values.view("uint8"))
    return out


class SmallMarket:
    """The state of one market between rounds, from its live edges.

    Edges are numbered by proposer and position, and acceptors by id. An edge takes about 30 bytes,
    and three times that while the edges are sorted. ``columns`` is emptied on the way.
    """

    def __init__(self, columns: dict[str, np.ndarray], kiraly: bool):
        self.kiraly, self.passes = kiraly, 2 if kiraly else 1
        order = np.lexsort((columns["p_pos"], columns["proposer_id"]))
        column = lambda name: columns.pop(name)[order]
        ids = column("proposer_id")
        new_proposer = np.append(True, ids[1:] != ids[:-1])
        self.proposer_ids = ids[new_proposer]
        self.first = numbers(np.append(np.flatnonzero(new_proposer), len(order)))
        self.proposer = numbers(np.cumsum(new_proposer) - 1)
        self.acceptor_ids, acceptor = np.unique(column("acceptor_id"), return_inverse=True)
        self.acceptor = numbers(acceptor)
        del ids, acceptor
        self.p_rank, self.p_pos, self.a_rank, self.a_pos = (numbers(column(c)) for c in ("p_rank", "p_pos", "a_rank", "a_pos"))
        # Edges that a proposer tries in any order have the same tier; Gale-Shapley tries them one by one.
        self.tier = self.p_rank if kiraly else range(len(order))
        struck = column("struck").astype("int8")
        self.struck = array("b", struck.tobytes())
        self.live = int(np.maximum(1 - struck, 1).sum(dtype="int64"))
        self.holder = array("q", [-1]) * len(self.acceptor_ids)  # the edge that each acceptor holds
        held = np.flatnonzero(column("held")).tolist()
        for e in held:
            self.holder[self.acceptor[e]] = e
        self.held = len(held)
        self.at, self.tries = self.first[:-1], array("b", bytes(len(self.first) - 1))
        matched = {self.proposer[e] for e in held}
        self.bids = self.next_bids(p for p in range(len(self.at)) if p not in matched)

    def pack(self) -> bytes:
        return pickle.dumps(vars(self), protocol=5)

    @classmethod
    def unpack(cls, data: bytes) -> SmallMarket:
        market = cls.__new__(cls)
        vars(market).update(pickle.loads(data))
        return market

    def current(self, proposer: int) -> list[int]:
        """The edges among which the proposer's next bid is; its held edge is one of them."""
        at, end, struck, tier = self.at[proposer], self.first[proposer + 1], self.struck, self.tier
        while self.tries[proposer] < self.passes:
            tries = self.tries[proposer]
            while at < end:
                found, this = [], tier[at]
                self.at[proposer] = at
                while at < end and tier[at] == this:
                    if struck[at] <= tries:
                        found.append(at)
                    at += 1
                if found:
                    return found
            self.tries[proposer] += 1
            at = self.first[proposer]
        return []

    def next_bids(self, free) -> list[int]:
        bids = []
        for edges in map(self.current, free):
            if edges:
                bids.append(next((e for e in edges if self.holder[self.acceptor[e]] < 0), edges[0]))
        return bids

    def uncertain(self, held: int) -> bool:
        return self.kiraly and any(self.holder[self.acceptor[e]] < 0 for e in self.current(self.proposer[held]))

    def strike(self, e: int) -> None:
        self.struck[e] += 1
        if not self.kiraly or self.struck[e] == self.passes:
            self.live -= 1

    def round(self) -> None:
        """All acceptors choose among their bids and the edge they hold; then the losers bid anew."""
        offers = defaultdict(list)
        for e in self.bids:
            offers[self.acceptor[e]].append(e)
        won, lost, struck = {}, [], []
        for acceptor, edges in offers.items():
            held = self.holder[acceptor]
            taken = held >= 0
            unsure = taken and self.uncertain(held)
            if taken:
                edges.append(held)

            def order(e: int) -> tuple:
                last = (self.a_rank[e], -self.struck[e] if self.kiraly else 0, e != held, self.a_pos[e])
                return (unsure and e == held, *last)

            won[acceptor] = best = min(edges, key=order) if len(edges) > 1 else edges[0]
            self.held += not taken
            losers = [e for e in edges if e != best]
            lost += losers
            if not self.kiraly or taken:
                struck += [e for e in losers if not (unsure and e == held)]
        for e in struck:
            self.strike(e)
        for acceptor, e in won.items():
            self.holder[acceptor] = e
        self.bids = self.next_bids(self.proposer[e] for e in lost)

    def edges(self) -> Iterator[dict[str, np.ndarray]]:
        """The state in batches: all live edges, or only those held once no edge bids any more."""
        acceptor, proposer = np.frombuffer(self.acceptor, self.acceptor.typecode), np.frombuffer(self.proposer, self.proposer.typecode)
        holder, struck = np.frombuffer(self.holder, "int64"), np.frombuffer(self.struck, "int8")
        held = np.sort(holder[holder >= 0])
        live = np.flatnonzero(struck < self.passes) if self.bids else held
        uncertain = np.array([e for e in held.tolist() if self.uncertain(e)], "int64")
        for start in range(0, len(live), ROWS):
            e = live[start : start + ROWS]
            given = {c: np.frombuffer(a, a.typecode)[e] for c in ("p_rank", "p_pos", "a_rank", "a_pos") for a in [getattr(self, c)]}
            yield given | {
                "proposer_id": self.proposer_ids[proposer[e]],
                "acceptor_id": self.acceptor_ids[acceptor[e]],
                "held": holder[acceptor[e]] == e,
                "struck": struck[e],
                "taken": holder[acceptor[e]] >= 0,
                "uncertain": np.isin(e, uncertain),
                "bid": np.isin(e, self.bids),
            }


def _results(market: SmallMarket, own: dict, types: dict, first_round: int, rounds: int | None, pack: bool) -> Iterator[pa.RecordBatch]:
    """Run the rounds of a market with the key values ``own``; gives its state, and rows with the counts of its rounds."""
    counts = []
    while market.bids and (rounds is None or len(counts) < rounds):
        counts.append((first_round + len(counts), len(market.bids), market.live, market.held))
        market.round()
    types = types | {"stage": pa.string(), "packed": pa.binary()} | dict.fromkeys(COUNTS, pa.int64())

    def rows(n: int, stage: str, values: dict) -> pa.RecordBatch:
        values = values | {c: [v] * n for c, v in own.items()} | {"stage": [stage] * n}
        columns = [pa.array(values[c]).cast(t) if c in values else pa.nulls(n, t) for c, t in types.items()]
        return pa.RecordBatch.from_arrays(columns, names=list(types))

    if market.bids and pack and len(market.acceptor) <= PACKED_EDGES:
        yield rows(1, "packed", {"packed": [market.pack()]})
    else:
        for state in market.edges():
            yield rows(len(state["held"]), "small" if market.bids else "done", state)
    if counts:
        yield rows(len(counts), "counts", dict(zip(COUNTS, zip(*counts))))


def rounds_of_market(keys: list[str], kiraly: bool, *options) -> Callable:
    """A function that takes a market's live edges and gives its state after more rounds.

    ``options``: the number of the first round, the most rounds to run (None: all), and whether to pack
    the state of a market that goes on. ``stage`` says whether any edge will still bid, and whether the
    row is packed; it is "counts" for rows that have only the keys and the bids, live and held edges at
    the start of a round.
    """

    def run(edges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = {c: [] for c in USED}
        for batch in edges:
            own, schema = {c: batch[c][0].as_py() for c in keys}, batch.schema
            for c, values in parts.items():
                # Copied, as a view of one column would keep the whole batch.
                values.append(narrow(batch[c].to_numpy(zero_copy_only=False)).copy())
        market = SmallMarket({c: np.concatenate(parts.pop(c)) for c in USED}, kiraly)
        yield from _results(market, own, {f.name: f.type for f in schema}, *options)

    return run


def rounds_of_packed(keys: list[str], *options) -> Callable:
    """The same for rows that each hold a packed market; the other columns only tell the types."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types = {f.name: f.type for f in batch.schema if f.name != "packed"}
            for i in range(batch.num_rows):
                own = {c: batch[c][i].as_py() for c in keys}
                yield from _results(SmallMarket.unpack(batch["packed"][i].as_py()), own, types, *options)

    return run
