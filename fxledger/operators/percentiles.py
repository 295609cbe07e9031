"""Exact nearest-rank percentiles per group, balanced under skew.

The q-percentile of n sorted values is the value at position ceil(q * n).  A
window sorting each group in one task would put a dominant group (one country
holding a third of all rows) on one core, and an in-memory percentile aggregate
would hold all its values.  This operator instead:

1. counts rows per (group, value) -- a map-side combined aggregate, so repeated
   values cost nothing;
2. assigns each distinct value to a fine logarithmic bucket (64 per octave) and
   counts rows per (group, bucket); a window over buckets gives cumulative
   counts, with at most a few thousand buckets per group;
3. finds, per group and q, the bucket holding position ceil(q * n), and ranks
   only the distinct values inside those few buckets.

Every step is a shuffle of aggregated rows; no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Buckets per doubling of the value.
_BUCKETS_PER_OCTAVE = 64


def _bucket(value):
    """A bucket number that never decreases as ``value`` grows."""
    mag = F.floor(F.log2(F.abs(value)) * _BUCKETS_PER_OCTAVE)
    # Offset so that magnitudes of both signs and zero stay in order.
    big = F.lit(1 << 20)
    return (F.when(value > 0, big + mag)
            .when(value < 0, -big - mag)
            .otherwise(F.lit(0))).cast("long")


def _rank_of(q: float, n):
    """ceil(q * n) computed exactly on the decimal value of ``q``, at least 1."""
    frac = Fraction(str(q))
    num, den = frac.numerator, frac.denominator
    rank = F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("long")
    return F.greatest(rank, F.lit(1).cast("long"))


def nearest_rank_percentiles(df: DataFrame, groups: Sequence[str], value: str,
                             quantiles: Sequence[float],
                             names: Sequence[str]) -> DataFrame:
    """Per group: ``n`` and the nearest-rank percentile of ``value`` for each q.

    NULL values are ignored; groups without values give no row.  Output
    columns: the group columns, ``n`` and one column per entry of ``names``.
    """
    groups = list(groups)
    vals = df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(
        F.count(F.lit(1)).alias("__cnt")).withColumn("__bucket", _bucket(F.col(value)))
    buckets = vals.groupBy(*groups, "__bucket").agg(F.sum("__cnt").alias("__bcnt"))
    wg = Window.partitionBy(*groups)
    wc = wg.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.withColumns({
        "__n": F.sum("__bcnt").over(wg),
        "__upto": F.sum("__bcnt").over(wc),
    })
    wanted = F.array(*[F.struct(F.lit(i).alias("qi"), _rank_of(q, F.col("__n")).alias("r"))
                       for i, q in enumerate(quantiles)])
    targets = buckets.select(*groups, "__bucket", "__n", "__upto", "__bcnt",
                             F.explode(wanted).alias("__t")).filter(
        (F.col("__t.r") > F.col("__upto") - F.col("__bcnt"))
        & (F.col("__t.r") <= F.col("__upto"))).select(
        *[F.col(g).alias(f"__g{i}") for i, g in enumerate(groups)],
        F.col("__bucket").alias("__tb"), "__n", F.col("__t.qi").alias("__qi"),
        (F.col("__t.r") - (F.col("__upto") - F.col("__bcnt"))).alias("__rank_in"))
    cond = [F.col(g).eqNullSafe(F.col(f"__g{i}")) for i, g in enumerate(groups)]
    cond.append(F.col("__bucket") == F.col("__tb"))
    inside = vals.join(targets, cond, "inner").select(
        *groups, "__bucket", value, "__cnt", "__n", "__qi", "__rank_in")
    wb = Window.partitionBy(*groups, "__bucket", "__qi").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("__upto_v", F.sum("__cnt").over(wb))
    hits = inside.filter((F.col("__upto_v") >= F.col("__rank_in"))
                         & (F.col("__upto_v") - F.col("__cnt") < F.col("__rank_in")))
    out = hits.groupBy(*groups).agg(
        F.max("__n").alias("n"),
        *[F.max(F.when(F.col("__qi") == i, F.col(value))).alias(name)
          for i, name in enumerate(names)])
    return out


def approx_percentiles(df: DataFrame, groups: Sequence[str], value: str,
                       quantiles: Sequence[float], names: Sequence[str],
                       accuracy: int = 10000) -> DataFrame:
    """Per group: exact ``n`` and approximate percentiles from a bounded summary.

    ``percentile_approx`` keeps a fixed-size quantile summary per group and
    partition, merged map-side; each result is one of the group's values and
    its rank error is at most n / accuracy.
    """
    groups = list(groups)
    vals = df.filter(F.col(value).isNotNull())
    agg = vals.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(quantiles), accuracy).alias("__p"))
    return agg.select(*groups, "n",
                      *[F.col("__p")[i].alias(name) for i, name in enumerate(names)])
