"""Constant lookup tables inside Spark expressions.

Spark searches a map from end to end for a key. A table of tens of thousands of keys
is therefore laid out as arrays here, with a place for every key that its hash leads
to: the hash picks a divisor, and the remainder by that divisor is the key's place.
"""

from __future__ import annotations

import base64
import json
from collections import defaultdict

import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: list, kind: str) -> Column:
    """An array constant of ``string``, ``int`` or ``binary`` values, which Spark parses once."""
    plain = [base64.b64encode(v).decode() if isinstance(v, bytes) else v for v in values]
    return F.from_json(F.lit(json.dumps(plain)), f"array<{kind}>")


def _signed_hash(key: bytes) -> int:
    """What Spark's ``xxhash64`` gives for the bytes of one column."""
    h = xxhash.xxh64_intdigest(key, seed=42)
    return h - (1 << 64) if h >> 63 else h


def constant_map(table: dict, key_kind: str, value_kind: str) -> Column:
    """``table`` as a struct constant for :func:`look_up`; its keys are of one kind, bytes or text."""
    groups = defaultdict(list)
    n_groups = len(table) // 4 + 1
    for key in table:
        h = _signed_hash(key if isinstance(key, bytes) else key.encode())
        groups[h % n_groups].append((h, key))
    divisors, keys, values = [1] * n_groups, {}, {}
    for g, members in sorted(groups.items(), key=lambda x: (-len(x[1]), x[0])):
        divisor = 2 * len(table) + 1
        while len(places := {h % divisor for h, _ in members}) < len(members) or not keys.keys().isdisjoint(places):
            divisor += 1
        divisors[g] = divisor
        for h, key in members:
            keys[h % divisor], values[h % divisor] = key, table[key]
    size = max(divisors)
    return F.struct(
        constant_array(divisors, "int").alias("divisors"),
        constant_array([keys.get(i) for i in range(size)], key_kind).alias("keys"),
        constant_array([values.get(i) for i in range(size)], value_kind).alias("values"),
    )


def look_up(table: Column, key: Column) -> Column:
    """The value of ``key``, or NULL. ``key`` is used several times, so it should be a lambda's variable."""
    h = F.xxhash64(key)
    divisor = F.element_at(table["divisors"], (F.pmod(h, F.size(table["divisors"])) + 1).cast("int"))
    place = (F.pmod(h, divisor) + 1).cast("int")
    return F.when(F.element_at(table["keys"], place) == key, F.element_at(table["values"], place))


def bind(value: Column, body) -> Column:
    """``body(value)``, with ``value`` evaluated once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)
