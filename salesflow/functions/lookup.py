"""Constant lookups: small, fixed mappings applied as a map literal."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_lookup(key: str | Column, mapping: Mapping) -> Column:
    """Value of ``key`` in a constant mapping; a missing or null key gives null.

    Keys match exactly (case and spaces matter).  The map is a literal, so it is
    folded into the generated code and costs no join.
    """
    k = F.col(key) if isinstance(key, str) else key
    literal = F.create_map(*chain.from_iterable((F.lit(a), F.lit(b)) for a, b in mapping.items()))
    return F.when(k.isNotNull(), F.try_element_at(literal, k))
