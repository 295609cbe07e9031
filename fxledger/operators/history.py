"""Per-key validity intervals over an ordered history, without key skew.

For rows of one key ordered by (date, id), ``valid_to`` is the next row's date,
``valid_from`` the row's own date except on the key's first row, and
``last_transaction`` marks the key's last row.  A plain window partitioned by the
key would sort a hot key (an account holding a third of all rows) in one task.
Instead the work is split in two:

1. rows are aggregated per (key, day) into the day's first and last id -- a
   map-side combined aggregate;
2. a window over those day rows, partitioned by key, finds each day's next day.
   A key has at most one row per calendar day here, so a partition is bounded
   by the length of the calendar, not by the key's volume;
3. the day rows are joined back on (key, day).  Within a day, the next row has
   the same date, so only the day's last id looks at the next day.

NULL keys share one history and NULL dates sort first, as one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_K, _D = "__hist_key", "__hist_day"


def day_boundaries(rows: DataFrame, key: str, date: str, order_id: str) -> DataFrame:
    """One row per (key, day): first and last id, next day, first/last day flags."""
    days = rows.groupBy(F.col(key).alias(_K), F.col(date).alias(_D)).agg(
        F.min(order_id).alias("__first_id"), F.max(order_id).alias("__last_id"))
    w = Window.partitionBy(_K).orderBy(F.col(_D).asc_nulls_first())
    return days.withColumns({
        "__next_day": F.lead(_D).over(w),
        "__first_day": F.row_number().over(w) == 1,
        "__last_day": F.lead(F.lit(True)).over(w).isNull(),
    })


def with_validity(rows: DataFrame, key: str = "customer_id",
                  date: str = "transaction_date", order_id: str = "transaction_id",
                  days: DataFrame | None = None) -> DataFrame:
    """``rows`` with valid_from, valid_to and last_transaction added.

    ``date`` must be a date column and ``order_id`` unique and non-NULL.  Extra
    per-day columns may be supplied through ``days`` (the output of
    ``day_boundaries``, possibly enriched); they are carried onto every row.
    """
    if days is None:
        days = day_boundaries(rows, key, date, order_id)
    cond = (F.col(key).eqNullSafe(F.col(_K))) & (F.col(date).eqNullSafe(F.col(_D)))
    joined = rows.join(days, cond, "inner")
    oid = F.col(order_id)
    out = joined.withColumns({
        "valid_from": F.when(F.col("__first_day") & (oid == F.col("__first_id")),
                             F.lit(None).cast("date")).otherwise(F.col(date)),
        "valid_to": F.when(oid < F.col("__last_id"), F.col(date)).otherwise(
            F.col("__next_day")),
        "last_transaction": F.col("__last_day") & (oid == F.col("__last_id")),
    })
    return out.drop(_K, _D, "__first_id", "__last_id", "__next_day", "__first_day",
                    "__last_day")
