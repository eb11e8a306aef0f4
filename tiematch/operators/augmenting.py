"""Augmenting paths in markets that are small enough for one task.

All trees of a phase grow together, one level a step, as array operations over the market's edges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def augmented(first: np.ndarray, acceptor: np.ndarray, partner: np.ndarray, holder: np.ndarray) -> bool:
    """Lengthen a matching by one phase of disjoint augmenting paths; False if there is none.

    Proposer ``p`` lists ``acceptor[first[p]:first[p + 1]]``. ``partner`` and ``holder`` have the partner of each
    proposer and acceptor, or -1; they are changed.
    """
    root = np.full(len(partner), -1)  # of the tree that each proposer is in
    reached_by = np.full(len(holder), -1)
    front = np.flatnonzero(partner < 0)
    root[front] = front
    has_path = np.zeros(len(partner), bool)
    ends = []
    while len(front):
        sizes = first[front + 1] - first[front]
        edge = np.arange(sizes.sum()) + np.repeat(first[front] - np.cumsum(sizes) + sizes, sizes)
        reached, by = acceptor[edge], np.repeat(front, sizes)
        new = reached_by[reached] < 0
        reached, at = np.unique(reached[new], return_index=True)
        reached_by[reached] = by = by[new][at]
        free = holder[reached] < 0
        roots, at = np.unique(root[by[free]], return_index=True)
        ends.append(reached[free][at])  # one path for each tree
        has_path[roots] = True
        front = holder[reached[~free]]
        root[front] = root[by[~free]]
        front = front[~has_path[root[front]]]  # trees that have their path need not grow
    ends = np.concatenate(ends) if ends else np.empty(0, int)
    found = len(ends) > 0
    while len(ends):  # back to the roots, changing partners on the way
        proposer = reached_by[ends]
        before = partner[proposer]
        partner[proposer], holder[ends] = ends, proposer
        ends = before[before >= 0]
    return found


def largest_of_market(keys: list[str]) -> Callable:
    """A function that takes a market's edges, and its pairs as rows that are ``held``, and gives a largest matching."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in rows:
            own, schema = {c: batch[c][0] for c in keys}, batch.schema
            parts.append([batch[c].to_numpy(zero_copy_only=False).copy() for c in ("proposer_id", "acceptor_id", "held")])
        proposer, acceptor, held = (np.concatenate(p) for p in zip(*parts))
        del parts
        proposers, proposer = np.unique(proposer, return_inverse=True)
        acceptors, acceptor = np.unique(acceptor, return_inverse=True)
        partner, holder = np.full(len(proposers), -1), np.full(len(acceptors), -1)
        partner[proposer[held]], holder[acceptor[held]] = acceptor[held], proposer[held]
        order = np.argsort(proposer[~held], kind="stable")
        first = np.append(0, np.cumsum(np.bincount(proposer[~held], minlength=len(proposers))))
        acceptor = acceptor[~held][order]
        while augmented(first, acceptor, partner, holder):
            pass
        matched = np.flatnonzero(partner >= 0)
        values = {"proposer_id": proposers[matched], "acceptor_id": acceptors[partner[matched]]}
        values |= {c: pa.repeat(v, len(matched)) for c, v in own.items()}
        names = [*keys, "proposer_id", "acceptor_id"]
        yield pa.RecordBatch.from_arrays([pa.array(values[c]).cast(schema.field(c).type) for c in names], names=names)

    return run
