"""Mixing the documents of several sources to target weights.

Documents get random but repeatable keys.  Within each source they are sorted by key,
range by range, and running sums over the ranges tell how many words stand before each
document.  A source is cut exactly where its budget of words ends; a source that is
smaller than its budget is repeated.  All of it is DataFrame code.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.sources.tables import shared_work_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), max_epochs: int = 3,
                id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: how many of its words the mix takes, repeats counted.

    The mix is as large as all sources together.  ``weights`` are dealt to the sources in
    order of name, over and over, a missing name being a source of its own and the last.
    No source is taken more than ``max_epochs`` times; what it cannot give is shared by
    the others.  Returns ``doc_id``, ``size`` (words; NULL has none),
    ``source_size``, ``target`` (words wanted of the source), ``taken``, ``source`` and
    ``text_key``, a hash of id and text.

    The taken words of a source add up to its target, rounded to whole words: its last
    document is taken in part.  Which documents are taken once more than others depends
    on their id and text only, so reruns agree.  Rows equal in id, text and source are
    counted as one with a number of copies, and told apart only in the result.  The
    sources themselves must be few enough for one task to rank.
    """
    shared_work_dir(docs.sparkSession)
    sizes = (docs.select(F.col(id_col).cast("long").alias("doc_id"),
                         F.col(source_col).cast("string").alias("source"),
                         F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0))
                         .cast("long").alias("size"),
                         _text_key(id_col, text_col).alias("text_key"))
             .groupBy("source", "text_key", "doc_id", "size")
             .agg(F.count("*").alias("copies")).checkpoint())
    # As many ranges as a range has rows: neither grows faster than the root of the input.
    ranges = max(1, ceil(sqrt(sizes.count())))
    sizes = sizes.withColumn("range", F.shiftright(
        F.shiftrightunsigned("text_key", 32) * F.lit(ranges), 32))
    sums = (sizes.groupBy("source", "range")
            .agg(F.sum(F.col("size") * F.col("copies")).alias("words")))
    starts = sums.select(F.col("source").alias("of_source"), F.col("range").alias("of_range"),
                         _sum_before("words", Window.partitionBy("source").orderBy("range"))
                         .alias("start"))
    within = Window.partitionBy("source", "range").orderBy("text_key", "doc_id", "size")
    placed = (sizes.withColumn("before", _sum_before(F.col("size") * F.col("copies"), within))
              .join(starts, F.col("source").eqNullSafe(F.col("of_source"))
                    & (F.col("range") == F.col("of_range")))
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))))
    budgets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, max_epochs)
    budgets = budgets.select(
        F.col("source").alias("name"), "source_size", "target",
        F.expr("coalesce(round(target)::long div nullif(source_size, 0), 0)").alias("epochs"),
        F.expr("coalesce(round(target)::long % nullif(source_size, 0), 0)").alias("rest"))
    left = F.col("rest") - F.col("start") - F.col("before") - F.col("copy") * F.col("size")
    return (placed.join(budgets, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size")
                     + F.greatest(F.lit(0), F.least("size", left))).alias("taken"),
                    "source", "text_key"))


def source_targets(sources: DataFrame, weights: Sequence[int], max_epochs: int) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with the ``target`` of each.

    Targets share the size of all sources by weight.  None exceeds ``max_epochs`` times
    its source; the excess goes to the others by weight, until none exceeds.  Sources are
    filled in the order in which they reach their limit as all targets rise together.
    """
    everything = Window.partitionBy(F.lit(0))
    rank = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last()))
    weighed = sources.select(
        "source", "source_size",
        F.element_at(F.array(*map(F.lit, weights)), (rank - 1) % len(weights) + 1)
        .cast("double").alias("weight"),
        (F.col("source_size") * F.lit(max_epochs)).cast("double").alias("most"),
        F.sum("source_size").over(everything).alias("total"))
    filling = everything.orderBy(F.col("most") / F.col("weight"),
                                 F.col("source").asc_nulls_last())
    rest = F.col("total") - _sum_before("most", filling)
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    full = weighed.withColumn(
        "full", F.col("most") * weight_left <= rest * F.col("weight"))
    shared = (F.col("total") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0))
              .over(everything))
    sharing = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return full.select("source", "source_size",
                       F.when(F.col("full"), F.col("most"))
                       .otherwise(shared * F.col("weight") / sharing).alias("target"))


def mixed_texts(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The texts of the mix: ``doc_id``, ``source``, ``epoch`` (from 1) and ``text``.

    ``mix`` comes from ``mix_sources`` over the same ``docs``.  A text taken in part
    gives its first words, with one space between them.  Texts without words are left out.
    """
    keys = ["source", "doc_id", "text_key"]
    wanted = (mix.where("taken > 0").groupBy(*keys)
              .agg(F.first("size").alias("size"), F.sum("taken").alias("taken"))
              .select(*(F.col(k).alias(f"m_{k}") for k in keys), "size", "taken"))
    texts = (docs.select(F.col(source_col).cast("string").alias("source"),
                         F.col(id_col).cast("long").alias("doc_id"),
                         _text_key(id_col, text_col).alias("text_key"),
                         F.col(text_col).alias("text"))
             .dropDuplicates(keys))
    same = (F.col("source").eqNullSafe(F.col("m_source"))
            & F.col("doc_id").eqNullSafe(F.col("m_doc_id"))
            & (F.col("text_key") == F.col("m_text_key")))
    left = F.col("taken") - (F.col("epoch") - 1) * F.col("size")
    first_words = F.array_join(F.slice(
        F.regexp_extract_all("text", F.lit(WORD), 0), F.lit(1), left.cast("int")), " ")
    return (texts.join(wanted, same)
            .withColumn("epoch", F.explode(F.sequence(
                F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))))
            .select("doc_id", "source", "epoch",
                    F.when(left >= F.col("size"), F.col("text")).otherwise(first_words)
                    .alias("text")))


def _text_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col))


def _sum_before(value: str | Column, window) -> Column:
    """The sum of ``value`` over all earlier rows, 0 for the first."""
    earlier = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(earlier), F.lit(0))
