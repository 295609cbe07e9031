"""Structured Streaming versions of the feed jobs.

The feed arrives as Parquet files in arrival order.  ``FeedStreams`` wires the
streaming queries of one deployment: every query keeps its progress in its own
checkpoint under one shared folder, so a stopped query resumes where it left
off without loss or repeats.

* The first-arrival table follows Spark's state, which holds the first row of each
  transaction id.  A row that turns out to come before the stored one takes its place, so
  it does not matter how the feed is cut into batches, and stored rows are not read again.
  Use the RocksDB state store for feeds whose rows do not fit the executors' memory.
* The converted feed (``stream_transaction_ledger``) is written by ``foreachBatch``: each
  micro-batch keeps the earliest-arrived row per transaction id, drops ids already stored
  and converts the rest at static cross rates.  A batch replayed after a failure therefore
  adds nothing twice.  Rows are only ever appended, so that the aggregates below can read
  the table as a stream; of rows that tie on their arrival, the earlier batch's stays.
  The stored ids are read by column (Parquet pruning) and semi-joined against
  the batch's ids, broadcast after a size check, so the stored table is never
  shuffled.
* The customer's country is attached in the same step, as a join of one batch that
  adaptive execution can split, so no stateful query has to join by customer.
* Aggregates (monthly totals, daily windows, balances) read the converted
  table as a stream, so each transaction id is counted once however often it
  was delivered.  Their state lives in the checkpoint.  Each batch adds the new
  values of the keys it changed as a version named after the batch, so a repeated
  batch changes nothing and no stored file is rewritten; ``FeedStreams.read`` gives
  the latest values.
* Quotes can arrive as a stream too.  Each batch stores a new snapshot of the cross
  rates, and the converted view joins the stored transactions to the newest one, so
  amounts follow their quotes in whatever order both land.
* The late-arrival split is two stateless queries, each writing one table
  through Spark's exactly-once file sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField
from pyspark.sql.types import StructType, TimestampNTZType

from fxledger.functions.aggregates import money_sum
from fxledger.functions.calendar import delay_micros, month_label
from fxledger.functions.money import signed_converted_amount
from fxledger.functions.parse import parse_number
from fxledger.operators import cleanse
from fxledger.operators.convert import (
    MAX_BROADCAST_RATE_ROWS,
    attach_rates,
    broadcast_if_small,
)
from fxledger.operators.dedup import keep_first
from fxledger.operators.rates import conversion_rates
from fxledger.sources import EXCHANGE_RATES_CLEAN, EXCHANGE_RATES_RAW, TRANSACTIONS_RAW
from fxledger.sources.versioned import (
    append_version,
    read_latest,
    read_version,
    read_versions,
    versions,
)
from fxledger.sources.writers import path_exists

HOUR_MICROS = 3_600_000_000
# Largest batch of ids broadcast into the semi join against stored ids.
MAX_BROADCAST_IDS = 5_000_000

CONVERTED_FEED = StructType([
    StructField("transaction_id", LongType(), True),
    StructField("customer_id", LongType(), True),
    StructField("transaction_date", DateType(), True),
    StructField("transaction_type", StringType(), True),
    StructField("currency", StringType(), True),
    StructField("amount", DoubleType(), True),
    StructField("amount_in_eur", DoubleType(), True),
    StructField("ingested_at", TimestampNTZType(), True),
])
#: What is stored of the converted feed: country is NULL where no customers were given.
STORED_FEED = StructType([*CONVERTED_FEED.fields, StructField("country", StringType(), True)])

#: Late rows of the raw feed, with the whole hours of their delay.
LATE_FEED = StructType([*TRANSACTIONS_RAW.fields, StructField("delay_hours", LongType(), True)])

#: Keys and columns of the result tables.
RESULTS = {
    "first_arrival": (["transaction_id"], TRANSACTIONS_RAW),
    "monthly_totals": (["month", "country"], StructType([
        StructField("month", StringType(), True),
        StructField("country", StringType(), True),
        StructField("transaction_count", LongType(), True),
        StructField("total_amount_eur", DoubleType(), True)])),
    "daily_windows": (["window_start", "country"], StructType([
        StructField("window_start", DateType(), True),
        StructField("country", StringType(), True),
        StructField("transaction_count", LongType(), True),
        StructField("total_amount_eur", DoubleType(), True),
        StructField("last_ingested_at", TimestampNTZType(), True)])),
    "customer_balances": (["customer_id"], StructType([
        StructField("customer_id", LongType(), True),
        StructField("transaction_count", LongType(), True),
        StructField("net_amount_eur", DoubleType(), True),
        StructField("last_ingested_at", TimestampNTZType(), True)])),
}
RESULTS["daily_windows_closed"] = RESULTS["daily_windows"]

FIRST_ARRIVAL_ORDER = ["ingested_at"]

_ID_ONLY = StructType([StructField("transaction_id", LongType(), True)])


def read_feed(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
              max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed files of ``source_dir`` as a stream, with the declared schema."""
    reader = (spark.readStream.schema(TRANSACTIONS_RAW)
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def first_arrivals(batch: DataFrame) -> DataFrame:
    """Per transaction id, the row of ``batch`` that arrived first.

    Ties on ingested_at go to the row sorting first on the other columns in
    table order, NULLs first.
    """
    return keep_first(batch, ["transaction_id"], FIRST_ARRIVAL_ORDER)


def unseen(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """``rows`` whose transaction_id is not yet stored in ``table``."""
    if not path_exists(spark, table):
        return rows
    stored = spark.read.schema(_ID_ONLY).parquet(table)
    ids = broadcast_if_small(rows.select("transaction_id"), MAX_BROADCAST_IDS)
    known = stored.join(ids, "transaction_id", "left_semi")
    return rows.join(known, "transaction_id", "left_anti")


def convert_feed(rows: DataFrame, rates: DataFrame, outflow: str = "out") -> DataFrame:
    """Raw feed rows parsed and converted: the columns of ``CONVERTED_FEED`` and ``rate``."""
    parsed = rows.select(
        "transaction_id", "customer_id",
        F.to_date("transaction_date").alias("transaction_date"),
        "transaction_type", "currency",
        parse_number(F.col("amount")).alias("amount"), "ingested_at")
    amount = signed_converted_amount(F.col("multiplier"), F.col("rate"), F.col("amount"),
                                     F.col("transaction_type"), outflow)
    return attach_rates(parsed, rates, checked_broadcast=False).withColumn(
        "amount_in_eur", amount).select(*CONVERTED_FEED.fieldNames(), "rate")


class FeedStreams:
    """The streaming queries of one feed, rooted at ``work_dir``.

    ``rates`` are the static EUR conversion rates (``rates.conversion_rates``)
    and ``customers`` the static clean customer table.  By default each method
    processes what has landed and returns (``availableNow``); with
    ``trigger_interval`` (such as ``"1 minute"``) the queries keep running and
    are collected in ``self.queries``.
    """

    def __init__(self, spark: SparkSession, source_dir: str, work_dir: str,
                 rates: DataFrame | None = None, customers: DataFrame | None = None,
                 file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None,
                 trigger_interval: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.work_dir = work_dir.rstrip("/")
        self.rates = rates
        self.customers = customers
        self.file_glob = file_glob
        self.max_files_per_trigger = max_files_per_trigger
        self.trigger_interval = trigger_interval
        self.queries = []
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{self.work_dir}/_rdd_checkpoints")

    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def _checkpoint(self, name: str) -> str:
        return f"{self.work_dir}/_checkpoints/{name}"

    def _feed(self) -> DataFrame:
        return read_feed(self.spark, self.source_dir, self.file_glob,
                         self.max_files_per_trigger)

    def _run(self, writer, name: str):
        writer = writer.option("checkpointLocation", self._checkpoint(name)).queryName(
            f"{name}_{abs(hash(self.work_dir)) % 10**8}")
        if self.trigger_interval:
            query = writer.trigger(processingTime=self.trigger_interval).start()
            self.queries.append(query)
            return query
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    # -- first arrival and converted feed ---------------------------------

    def dedup_first_arrival(self) -> DataFrame:
        """Keep each transaction id once, as first delivered, in ``first_arrival``.

        Rows that tie on ``ingested_at`` are settled as in ``first_arrivals``.
        """
        rest = [c for c in TRANSACTIONS_RAW.fieldNames()
                if c not in ("transaction_id", "ingested_at")]
        first = self._feed().groupBy("transaction_id").agg(
            F.min(F.struct("ingested_at", *rest)).alias("first")).select(
            "transaction_id", "first.*")
        return self._keep_latest(first, "first_arrival")

    def transaction_ledger(self) -> str:
        """Append each transaction id once, converted to EUR, to ``converted_feed``."""
        if self.rates is None:
            raise ValueError("conversion rates are needed for the converted feed")
        table = self._converted_table()
        rates = broadcast_if_small(self.rates, MAX_BROADCAST_RATE_ROWS, cache=True)

        def change(rows: DataFrame) -> DataFrame:
            converted = convert_feed(rows, rates)
            if self.customers is None:
                converted = converted.withColumn("country", F.lit(None).cast("string"))
            else:
                converted = converted.join(
                    self.customers.filter(F.col("customer_id").isNotNull()).select(
                        "customer_id", "country"), "customer_id", "left")
            return converted.select(*STORED_FEED.fieldNames())

        def step(batch: DataFrame, batch_id: int) -> None:
            rows = first_arrivals(batch).persist()  # read twice: for its ids and whole
            try:
                change(unseen(batch.sparkSession, rows, table)).write.mode("append").parquet(
                    table)
            finally:
                rows.unpersist()

        self._run(self._feed().writeStream.foreachBatch(step), "converted_feed")
        return table

    # -- aggregates over the converted feed -------------------------------

    def read(self, name: str) -> DataFrame:
        """The latest values of the result table ``name`` (a key of ``RESULTS``)."""
        keys, schema = RESULTS[name]
        if not versions(self.spark, self.path(name)):
            return self.spark.createDataFrame([], schema)
        return read_latest(self.spark, self.path(name), schema, keys)

    def _converted_table(self) -> str:
        """The path of the converted feed table; created empty when not there yet."""
        table = self.path("converted_feed")
        if not path_exists(self.spark, table):
            self.spark.createDataFrame([], STORED_FEED).write.parquet(table)
        return table

    def _converted_stream(self, with_country: bool = True) -> DataFrame:
        """The converted feed table as a stream."""
        if with_country and self.customers is None:
            raise ValueError("the clean customer table is needed here")
        return self.spark.readStream.schema(STORED_FEED).parquet(self._converted_table())

    def _keep_latest(self, aggregated: DataFrame, name: str,
                     after: Callable[[int], None] = lambda batch_id: None) -> DataFrame:
        """Store what each batch changes in ``aggregated``; returns the latest values."""
        columns = RESULTS[name][1].fieldNames()

        def step(batch: DataFrame, batch_id: int) -> None:
            append_version(batch.select(*columns), self.path(name), batch_id)
            after(batch_id)

        self._run(aggregated.writeStream.outputMode("update").foreachBatch(step), name)
        return self.read(name)

    def monthly_totals(self) -> DataFrame:
        """Keep per-month, per-country counts and EUR totals in ``monthly_totals``."""
        totals = self._converted_stream().groupBy(
            month_label(F.col("transaction_date")).alias("month"), "country").agg(
            F.count(F.lit(1)).alias("transaction_count"),
            money_sum(F.col("amount_in_eur")).alias("total_amount_eur"))
        return self._keep_latest(totals, "monthly_totals")

    def daily_country_windows(self, lateness_days: int = 3) -> DataFrame:
        """Daily event-time windows per country, with the days still open.

        Rows without a date, and rows arriving more than ``lateness_days``
        after the start of their day, are left out, and no others.  A day is closed
        once the feed has reached an arrival time that its rows may not have;
        ``daily_windows_closed`` receives its windows then, once each.  Dates of other
        rows close nothing, so a row dated ahead does no harm.  The state holds one
        entry per day and country.
        """
        def last_arrival(day: str) -> Column:
            return F.timestamp_add("DAY", F.lit(lateness_days),
                                   F.col(day).cast("timestamp_ntz"))

        windows = self._converted_stream().filter(
            F.col("ingested_at") <= last_arrival("transaction_date")).groupBy(
            F.col("transaction_date").alias("window_start"), "country").agg(
            F.count(F.lit(1)).alias("transaction_count"),
            money_sum(F.col("amount_in_eur")).alias("total_amount_eur"),
            F.max("ingested_at").alias("last_ingested_at"))

        def close_days(batch_id: int) -> None:
            current, closed = self.read("daily_windows"), self.read("daily_windows_closed")
            reached = current.agg(F.max("last_ingested_at")).first()[0]
            if reached is None:
                return
            over = current.filter(last_arrival("window_start") < F.lit(reached).cast(
                "timestamp_ntz"))
            new = over.join(closed.select("window_start").distinct(), "window_start",
                            "left_anti").select(*over.columns)
            append_version(new, self.path("daily_windows_closed"), batch_id)

        return self._keep_latest(windows, "daily_windows", close_days)

    def customer_balances(self) -> DataFrame:
        """Maintain each customer's running EUR balance in ``customer_balances``."""
        balances = self._converted_stream(with_country=False).filter(
            F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("transaction_count"),
            money_sum(F.col("amount_in_eur")).alias("net_amount_eur"),
            F.max("ingested_at").alias("last_ingested_at"))
        return self._keep_latest(balances, "customer_balances")

    # -- quotes as a stream -------------------------------------------------

    def rate_feed(self, quotes_dir: str, file_glob: str = "*.parquet") -> None:
        """Take in landed quotes and store the cross rates that all quotes so far give.

        Cleansing can prefer a late quote to one that was used before, so every batch
        cleanses all quotes again; a daily quote file stays small.
        """
        quotes, stored = self.path("quotes"), self.path("cross_rates")

        def step(batch: DataFrame, batch_id: int) -> None:
            append_version(batch, quotes, batch_id)
            landed = read_versions(batch.sparkSession, quotes, EXCHANGE_RATES_RAW)
            clean = cleanse.clean_exchange_rates(
                landed.select(*EXCHANGE_RATES_RAW.fieldNames()))
            append_version(conversion_rates(clean, "EUR"), stored, batch_id)

        feed = self.spark.readStream.schema(EXCHANGE_RATES_RAW).option(
            "pathGlobFilter", file_glob)
        if self.max_files_per_trigger:
            feed = feed.option("maxFilesPerTrigger", self.max_files_per_trigger)
        self._run(feed.parquet(quotes_dir).writeStream.foreachBatch(step), "rate_feed")

    def cross_rates(self) -> DataFrame:
        """The cross rates of all quotes that have landed, with their exact multiplier."""
        schema = conversion_rates(self.spark.createDataFrame([], EXCHANGE_RATES_CLEAN)).schema
        if not versions(self.spark, self.path("cross_rates")):
            return self.spark.createDataFrame([], schema)
        return read_version(self.spark, self.path("cross_rates"), schema)

    def converted_at_landed_rates(self) -> DataFrame:
        """Each transaction of ``first_arrival`` at the newest cross rates, with ``rate``.

        Where no quote has landed yet, ``rate`` and ``amount_in_eur`` are NULL.
        """
        rates = broadcast_if_small(self.cross_rates(), MAX_BROADCAST_RATE_ROWS)
        return convert_feed(self.read("first_arrival"), rates)

    # -- late-arrival split -------------------------------------------------

    def late_arrival_split(self, lateness_days: int = 3) -> tuple[str, str]:
        """Split the raw feed into ``on_time`` and ``late`` tables.

        A row is late when it arrives more than ``lateness_days`` after its
        transaction_date; rows without a date are on time.  Late rows carry
        ``delay_hours``, the whole hours of delay rounded down.
        """
        feed = self._feed()
        delay = delay_micros(F.col("transaction_date"), F.col("ingested_at"))
        late = F.col("transaction_date").isNotNull() & (
            delay > F.lit(lateness_days * 24 * HOUR_MICROS))
        late_rows = feed.filter(late).withColumn(
            "delay_hours", F.floor(delay / F.lit(HOUR_MICROS)).cast("long"))
        on_time = feed.filter(~late | late.isNull())
        late_table, on_time_table = self.path("late"), self.path("on_time")
        self._run(late_rows.writeStream.format("parquet").option("path", late_table),
                  "late")
        self._run(on_time.writeStream.format("parquet").option("path", on_time_table),
                  "on_time")
        return late_table, on_time_table
