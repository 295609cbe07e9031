"""Declared schemas of the raw deliveries and the clean tables.

Reading with a declared schema skips inference and fails loudly when a delivery
changes shape, instead of silently re-typing a column.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS_RAW = _schema(
    ("customer_id", LongType()),
    ("country", StringType()),
    ("customer_age", IntegerType()),
    ("customer_gender", StringType()),
)

TRANSACTIONS_RAW = _schema(
    ("transaction_id", LongType()),
    ("customer_id", LongType()),
    ("transaction_date", TimestampNTZType()),
    ("transaction_type", StringType()),
    ("currency", StringType()),
    ("amount", StringType()),
    ("description", StringType()),
    ("ingested_at", TimestampNTZType()),
)

EXCHANGE_RATES_RAW = _schema(
    ("exchange_rate_id", LongType()),
    ("from_currency", StringType()),
    ("to_currency", StringType()),
    ("effective_date", StringType()),
    ("rate", StringType()),
)

#: Successive customer files, one after another.
CUSTOMER_FILES_RAW = _schema(
    *[(field.name, field.dataType) for field in CUSTOMERS_RAW], ("file_date", DateType()))

CUSTOMERS_CLEAN = CUSTOMERS_RAW

TRANSACTIONS_CLEAN = _schema(
    ("transaction_id", LongType()),
    ("customer_id", LongType()),
    ("transaction_date", TimestampNTZType()),
    ("transaction_type", StringType()),
    ("currency", StringType()),
    ("amount", DoubleType()),
    ("description", StringType()),
    ("ingested_at", TimestampNTZType()),
)

EXCHANGE_RATES_CLEAN = _schema(
    ("exchange_rate_id", LongType()),
    ("from_currency", StringType()),
    ("to_currency", StringType()),
    ("effective_date", DateType()),
    ("rate", DoubleType()),
)

LEDGER = _schema(
    ("transaction_id", LongType()),
    ("transaction_date", DateType()),
    ("customer_id", LongType()),
    ("country", StringType()),
    ("amount_in_eur", DoubleType()),
    ("valid_from", DateType()),
    ("valid_to", DateType()),
    ("last_transaction", BooleanType()),
)

RAW_SCHEMAS = {
    "customers_raw": CUSTOMERS_RAW,
    "transactions_raw": TRANSACTIONS_RAW,
    "exchange_rates_raw": EXCHANGE_RATES_RAW,
}
