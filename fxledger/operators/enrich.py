"""Dimension lookups: attributes of the dimension row with an equal key.

An account can hold a third of all transactions, so one partition of the join can be far
larger than the others.  Adaptive execution splits such a partition of a left join; the
dimension's side has one row per key and is cheap to read again for each part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup(facts: DataFrame, dim: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """``facts`` with ``attributes`` of the dimension row of an equal ``key``.

    ``dim`` must have at most one row per key.  Facts without a match (or with a
    NULL key) get NULL attributes; no fact row is added or lost.
    """
    columns = facts.columns + [a for a in attributes if a not in facts.columns]
    known = dim.filter(dim[key].isNotNull()).select(key, *attributes)
    return facts.join(known, key, "left").select(*columns)
