"""Keep one whole row per key: the first in a stated order.

Implemented as ``row_number() over (partition by keys order by ...) = 1``.  Spark
plans this filter as a group limit in two steps: a partial limit inside every
map task, before the shuffle, and a final one after it.  Every input partition
therefore sends at most one row per key to the shuffle, so a key that holds a
third of all rows (a flood of copies) costs no more than any other key.
Ordering is ascending with NULLs first and text in code-point order; ties are
broken by the remaining columns, so exact copies collapse to one row and the
result does not depend on partitioning.  NULL keys form a single group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__keep_first_rank__"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = (),
               descending: bool = False) -> DataFrame:
    """One row per distinct ``keys`` value: the first by ``order``.

    Ties on ``order`` are broken by the remaining columns in table order, so the
    result is deterministic and independent of partitioning.  With
    ``descending`` the last row is kept instead (NULLs then sort last).  Column
    order is preserved.
    """
    keys = list(keys)
    order = [c for c in order if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = order + rest
    if not fields:
        return df.select(*keys).distinct()
    sort = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first()
            for c in fields]
    w = Window.partitionBy(*keys).orderBy(*sort)
    ranked = df.withColumn(_RANK, F.row_number().over(w))
    return ranked.filter(F.col(_RANK) == 1).select(*df.columns)
