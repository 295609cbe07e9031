"""fxledger: a multi-currency transaction ledger built on Spark DataFrames.

The package turns three raw deliveries -- a customer file, a transaction feed and
a daily exchange-rate file -- into a cleansed, EUR-converted customer ledger with
per-customer validity intervals, plus reports, data-quality checks, exports and
streaming variants of the same rules.

Layout:

* ``fxledger.sources``   -- declared schemas, table readers and writers.
* ``fxledger.functions`` -- column expressions (text parsing, money, calendar).
* ``fxledger.operators`` -- DataFrame -> DataFrame building blocks.
* ``fxledger.plans``     -- whole jobs and named queries of ``(spark, folder)``.
* ``fxledger.streaming`` -- Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
