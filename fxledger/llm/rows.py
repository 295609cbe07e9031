"""Filtering documents row by row, whatever their ids and other columns are.

Ids can be missing or repeated, for example where a delivery was loaded twice.  So each row
gets a number, operators see that number as its id, and rows stay or go by it.  Numbers
follow the order in which a table is read.  They are the same whenever it is read again,
provided that ``docs`` comes from stored files or another source of fixed order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def number_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and the name of that column, new to ``docs``."""
    taken, name = {c.lower() for c in docs.columns}, "row"
    while name in taken:
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def keep_first_of_groups(docs: DataFrame, groups_of: Callable[[DataFrame, str], DataFrame],
                         id_col: str) -> DataFrame:
    """One row of ``docs`` for each group, with all its columns: that with the smallest id.

    ``groups_of`` takes the numbered rows and the name of their number, and returns each
    number with its group.  Missing ids come last, and of equal ids the first row stays.
    """
    numbered, row = number_rows(docs)
    number, group = F.col("number"), F.col("group")
    groups = groups_of(numbered, row).toDF("number", "group")
    ids = numbered.select(F.col(row).alias("number"), F.col(id_col).cast("long").alias("id"))
    first = (groups.join(ids, "number").groupBy(group)
             .agg(F.min(F.struct(F.col("id").isNull(), F.col("id"), number)).alias("first"))
             .select(F.col("first.number").alias(row)))
    return numbered.join(first, row, "left_semi").select(*_quoted(docs))


def drop_rows(docs: DataFrame, found: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows of ``docs`` whose number is not in the only column that ``found`` returns."""
    numbered, row = number_rows(docs)
    return numbered.join(found(numbered, row).toDF(row), row, "left_anti").select(*_quoted(docs))


def _quoted(docs: DataFrame) -> list[str]:
    return [f"`{c.replace('`', '``')}`" for c in docs.columns]
