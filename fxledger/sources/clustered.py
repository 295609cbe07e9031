"""The ledger stored so that lookups of a customer or of a day skip most files.

The table is cut into bands of customers with equally many rows, and each band into files
along the days.  A customer lies in few bands, and a day in few files of each band.  A very
active customer fills bands of their own.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.sources.schemas import LEDGER
from fxledger.sources.writers import publish

#: Fewest bands, and files in a band.  A lookup reads two at most beside those it fills.
FEWEST_BANDS = 12
#: Rows of a file in a large table.
ROWS_PER_FILE = 4_000_000


def write_clustered(ledger: DataFrame, target: str) -> None:
    """Write ``ledger`` into ``target``, replacing the whole table there.

    The new table is moved into place when it is complete; the old one is kept beside it
    as ``<target>-replaced-<id>``.  ``ledger`` should be a stored table, as it is counted first.
    """
    spark, run = ledger.sparkSession, uuid.uuid4().hex[:12]
    bands = max(FEWEST_BANDS, math.ceil(math.sqrt(ledger.count() / ROWS_PER_FILE)))
    # Sampled edges may differ between runs of a task, so the bands are stored.
    banded = (ledger.select(*LEDGER.fieldNames())
              .repartitionByRange(bands, "customer_id", "transaction_date", "transaction_id")
              .withColumn("band", F.spark_partition_id()).checkpoint())
    staged = f"{target}-staged-{run}"
    order = ["band", "transaction_date", "customer_id", "transaction_id"]
    (banded.repartitionByRange(bands * bands, *order).sortWithinPartitions(*order)
     .write.partitionBy("band").parquet(staged))
    publish(spark, staged, target, replaced=f"{target}-replaced-{run}")


def read_clustered(spark: SparkSession, target: str) -> DataFrame:
    """The ledger in ``target``, and for each row the ``file`` that it lies in."""
    return spark.read.schema(LEDGER).parquet(target).select(
        *LEDGER.fieldNames(), F.col("_metadata.file_path").alias("file"))
