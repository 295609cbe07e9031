"""Reading the raw deliveries and working folders.

Raw tables are Parquet files, or folders of them, named ``<table>.parquet`` inside a
delivery folder.
They are read with their declared schema so that the scan prunes columns and
pushes filters down, and a delivery whose columns differ fails at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fxledger.sources.schemas import CUSTOMER_FILES_RAW, RAW_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """The Parquet file of table ``name`` in a delivery folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def streamed_path(folder: str, name: str) -> str:
    """``table_path`` for a stream, which takes a single file only where a pattern names it."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema.

    A missing file raises Spark's own error; the session stays usable.
    """
    schema = CUSTOMER_FILES_RAW if name == "customer_files_raw" else RAW_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    return df.select(*schema.fieldNames())


def read_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The raw customer file of a delivery folder."""
    return read_raw(spark, folder, "customers_raw")


def read_customer_files(spark: SparkSession, folder: str) -> DataFrame:
    """All customer files of a delivery folder, each row with the date of its file."""
    return read_raw(spark, folder, "customer_files_raw")


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The raw transaction feed of a delivery folder."""
    return read_raw(spark, folder, "transactions_raw")


def read_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The raw daily quote file of a delivery folder."""
    return read_raw(spark, folder, "exchange_rates_raw")


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate and output tables of this session.

    It is the cluster's ``spark.checkpoint.dir``, so every executor sees it and
    data written there survives the loss of an executor.  When the setting is
    unset and Spark runs in local mode (a developer machine or a test), a fresh
    local folder is made and registered as the checkpoint folder; on a cluster
    an unset setting is an error rather than a silent machine-local folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if not conf_dir:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        conf_dir = tempfile.mkdtemp(prefix="fxledger-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder under the shared work folder that no earlier run used."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
