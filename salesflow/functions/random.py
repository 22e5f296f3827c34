"""Reproducible random draws for synthetic tables.

A draw is a hash of (seed, column name, row id), so the same parameters give the
same rows however Spark splits the work, unlike ``rand(seed)``, which depends on
partitioning.  Everything stays a JVM expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 52
_MASK = (1 << _BITS) - 1


def uniform(seed: int, name: str, row_id: Column) -> Column:
    """A uniform double in [0, 1) from the low 52 bits of a 64-bit hash."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(name), row_id)
    return h.bitwiseAND(F.lit(_MASK)).cast("double") / float(1 << _BITS)


def uniform_int(seed: int, name: str, row_id: Column, low: int, high: int) -> Column:
    """A uniform integer in ``low .. high - 1`` (upper bound excluded), as bigint."""
    return (F.lit(low) + F.floor(uniform(seed, name, row_id) * (high - low))).cast("long")


def lognormal(seed: int, name: str, row_id: Column, mu: float | Column, sigma: float | Column) -> Column:
    """exp(mu + sigma * z) with z standard normal by the Box-Muller transform."""
    u1 = uniform(seed, name + ":u1", row_id)
    u2 = uniform(seed, name + ":u2", row_id)
    z = F.sqrt(-2.0 * F.log(1.0 - u1)) * F.cos(2.0 * math.pi * u2)
    return F.exp(F.lit(mu) + F.lit(sigma) * z)


def choice(values: Sequence, u: Column) -> Column:
    """Pick one of ``values`` uniformly, given a uniform draw ``u`` in [0, 1)."""
    options = F.array(*[F.lit(v) for v in values])
    return F.element_at(options, (F.floor(u * len(values)) + 1).cast("int"))


def uuid_text(seed: int, name: str, row_id: Column) -> Column:
    """A UUID-form text id, unique per row id (the last 12 hex digits are the id)."""
    a = F.lpad(F.hex(F.xxhash64(F.lit(int(seed)), F.lit(name + ":a"), row_id)), 16, "0")
    b = F.lpad(F.hex(F.xxhash64(F.lit(int(seed)), F.lit(name + ":b"), row_id)), 16, "0")
    tail = F.lpad(F.hex(row_id), 12, "0")
    return F.lower(
        F.concat(
            F.substring(a, 1, 8), F.lit("-"),
            F.substring(a, 9, 4), F.lit("-4"),
            F.substring(a, 13, 3), F.lit("-8"),
            F.substring(b, 1, 3), F.lit("-"),
            tail,
        )
    )
