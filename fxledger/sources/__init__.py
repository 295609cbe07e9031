"""Schemas, readers and writers for the ledger's tables."""

from fxledger.sources.schemas import (
    CUSTOMERS_CLEAN,
    CUSTOMERS_RAW,
    EXCHANGE_RATES_CLEAN,
    EXCHANGE_RATES_RAW,
    LEDGER,
    RAW_SCHEMAS,
    TRANSACTIONS_CLEAN,
    TRANSACTIONS_RAW,
)
from fxledger.sources.tables import (
    new_run_dir,
    read_customer_files,
    read_customers,
    read_exchange_rates,
    read_raw,
    read_transactions,
    shared_work_dir,
    streamed_path,
    table_path,
)

__all__ = [
    "CUSTOMERS_CLEAN",
    "CUSTOMERS_RAW",
    "EXCHANGE_RATES_CLEAN",
    "EXCHANGE_RATES_RAW",
    "LEDGER",
    "RAW_SCHEMAS",
    "TRANSACTIONS_CLEAN",
    "TRANSACTIONS_RAW",
    "new_run_dir",
    "read_customer_files",
    "read_customers",
    "read_exchange_rates",
    "read_raw",
    "read_transactions",
    "shared_work_dir",
    "streamed_path",
    "table_path",
]
