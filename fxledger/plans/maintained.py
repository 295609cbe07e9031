"""A monthly country summary that is kept up to date instead of being rebuilt.

``take_delivery`` works out which transactions a new batch of feed rows adds or changes, and
moves only their old and new amounts in the stored summary.  Beside the summary it stores how
many transactions each customer has in a month, so that a customer who no longer has any is
taken out of the count of unique users.

Of the stored rows, only those that the batch may touch are shuffled.

All tables grow by versions, one for each delivery, and the summary's comes last.  A delivery
that broke off can be taken again, and one that was taken before changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fxledger.functions.aggregates import money_total, sum_totals, total_value
from fxledger.functions.calendar import month_label
from fxledger.operators.cleanse import TRANSACTION_ORDER, clean_transactions
from fxledger.operators.convert import convert_amounts
from fxledger.operators.enrich import lookup
from fxledger.operators.ledger import dated_transactions
from fxledger.sources import TRANSACTIONS_CLEAN, shared_work_dir
from fxledger.sources.versioned import append_version, read_latest, read_version, versions

GROUP = ["month", "country"]
CUSTOMER_MONTHS = (StructType().add("month", "string").add("country", "string")
                   .add("customer_id", "long").add("n", "long"))
SUMMARY = (StructType().add("month", "string").add("country", "string")
           .add("unique_users", "long").add("transaction_count", "long")
           .add("total_amount_eur", "double").add("converted", "long")
           .add("total", StructType().add("exact", "decimal(36,3)").add("beyond", "double")))
REPORT = [*GROUP, "unique_users", "transaction_count", "total_amount_eur"]


def take_delivery(spark: SparkSession, store: str, raw_batch: DataFrame, customers: DataFrame,
                  rates: DataFrame, number: int | None = None) -> DataFrame:
    """Bring the summary in ``store`` up to date with a batch; returns the rows that changed.

    ``number`` tells deliveries apart, and they must be taken in its order; by default each
    call is a new one.  A row whose transactions have all gone comes back with counts of 0.
    Customers and rates are those of all deliveries.
    """
    shared_work_dir(spark)
    taken = versions(spark, f"{store}/summary")
    if number is None:
        number = max(taken, default=-1) + 1
    if number not in taken:
        _update(spark, store, raw_batch, customers, rates, number)
    return read_version(spark, f"{store}/summary", SUMMARY, number).select(*REPORT)


def read_summary(spark: SparkSession, store: str) -> DataFrame:
    """The monthly country summary over all deliveries taken."""
    return read_latest(spark, f"{store}/summary", SUMMARY, GROUP).filter(
        "transaction_count > 0").select(*REPORT)


def _update(spark: SparkSession, store: str, raw_batch: DataFrame, customers: DataFrame,
            rates: DataFrame, number: int) -> None:
    def held(table: str, schema: StructType, keys: list[str],
             among: DataFrame | None = None) -> DataFrame:
        rows = read_latest(spark, f"{store}/{table}", schema, keys, number, among)
        return rows.select(F.struct(*keys).alias("__keys"), F.struct(*rows.columns).alias("old"))

    def beside_old(new: DataFrame, old: DataFrame, keys: list[str]) -> DataFrame:
        same = [F.col(k).eqNullSafe(F.col(f"__keys.{k}")) for k in keys]
        return new.join(old, same, "left").drop("__keys")

    arrived = clean_transactions(raw_batch)
    values = F.struct(*TRANSACTION_ORDER)
    old_values = F.struct(*[F.col(f"old.{c}") for c in TRANSACTION_ORDER])
    sent_before = held("transactions", TRANSACTIONS_CLEAN, ["transaction_id"],
                       among=raw_batch.select("transaction_id"))
    changed = beside_old(arrived, sent_before, ["transaction_id"]).filter(
        F.col("old").isNull() | (values < old_values)).checkpoint()
    append_version(changed.drop("old"), f"{store}/transactions", number)

    added = changed.select(F.lit(1).alias("sign"), *arrived.columns)
    removed = changed.filter("old IS NOT NULL").select(F.lit(-1).alias("sign"), "old.*")
    dated = dated_transactions(added.unionByName(removed), ["sign"])
    moved = convert_amounts(dated, rates)
    sign, amount = F.col("sign"), F.col("amount_in_eur")
    month = month_label(F.col("transaction_date")).alias("month")
    per_customer = moved.groupBy(month, "customer_id").agg(
        F.sum(sign).alias("n"), F.sum(F.when(amount.isNotNull(), sign)).alias("converted"),
        money_total(sign * amount).alias("total"))
    keys = [*GROUP, "customer_id"]
    per_customer = beside_old(lookup(per_customer, customers, "customer_id", ["country"]),
                              held("customer_months", CUSTOMER_MONTHS, keys,
                                   among=dated.select(month, "customer_id")), keys)
    before = F.coalesce("old.n", F.lit(0))
    per_customer = per_customer.withColumns(
        {"before": before, "after": before + F.col("n")}).drop("old").checkpoint()
    append_version(per_customer.select(*keys, F.col("after").alias("n")),
                   f"{store}/customer_months", number)

    users = F.when(F.col("customer_id").isNotNull(),
                   (F.col("after") > 0).cast("long") - (F.col("before") > 0).cast("long"))
    groups = per_customer.groupBy(*GROUP).agg(
        F.coalesce(F.sum(users), F.lit(0)).alias("unique_users"),
        F.sum("n").alias("transaction_count"), F.sum("converted").alias("converted"),
        sum_totals(F.col("total")).alias("total"))
    append_version(_moved_rows(beside_old(groups, held("summary", SUMMARY, GROUP), GROUP)),
                   f"{store}/summary", number)


def _moved_rows(groups: DataFrame) -> DataFrame:
    """The summary rows whose figures differ from their ``old`` ones."""
    def plus(name: str, kind: str = "long"):
        return (F.coalesce(F.col(name).cast(kind), F.lit(0).cast(kind))
                + F.coalesce(F.col(f"old.{name}"), F.lit(0).cast(kind))).cast(kind)

    beyond = F.coalesce(F.col("total.beyond") + F.col("old.total.beyond"), "total.beyond",
                        "old.total.beyond")
    now = groups.select(
        *GROUP, "old", plus("unique_users").alias("unique_users"),
        plus("transaction_count").alias("transaction_count"),
        plus("converted").alias("converted"),
        F.struct(plus("total.exact", "decimal(36,3)").alias("exact"),
                 beyond.alias("beyond")).alias("total"))
    now = now.withColumn("total_amount_eur",
                         F.when(F.col("converted") > 0, total_value(F.col("total"))))
    figures = ["unique_users", "transaction_count", "total_amount_eur"]
    same = F.struct(*figures).eqNullSafe(F.struct(*[F.col(f"old.{c}") for c in figures]))
    never_there = F.col("old").isNull() & (F.col("transaction_count") == 0)
    return now.filter(~same & ~never_there).select(*SUMMARY.fieldNames())
