"""Deterministic pseudo-random draws as Spark expressions.

A draw ``u(seed, key...)`` is the first 8 hex digits of
``md5(concat_ws(':', seed, key...))`` divided by 2^32: uniform on [0, 1),
independent across keys, identical on every executor and on every retry, so a
lost task recomputes exactly the same market. The same formula is easy to state
in SQL engines that have ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def uniform(seed: Column | str | int, *key: Column | str) -> Column:
    """Uniform draw on [0, 1) keyed by ``seed`` and ``key``.

    Strings name columns; pass ``F.lit(...)`` for a literal key part. An integer
    seed is a literal.
    """
    parts = [_as_col(seed)] + [_as_col(k) for k in key]
    h = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("double") / F.lit(_TWO_32)


def _as_col(x: Column | str | int) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)
