"""Passing documents through Python in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands for a missing id inside numpy arrays; it sorts after every real id.
NO_ID = np.iinfo(np.int64).max


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Just the id and the text of ``docs`` as ``doc_id`` and ``text`` (NULL: empty).

    Other columns are left behind, so their names cannot clash with results.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def pieces(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes`` at most.

    A single longer text passes as a batch of one row.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(
            zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def binary(column: pa.Array) -> pa.Array:
    """The UTF-8 bytes of a text column, without copying them."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type)
                       else pa.binary())


def ids_of(column: pa.Array) -> np.ndarray:
    """Ids as numpy integers, with ``NO_ID`` for a missing one."""
    return column.fill_null(int(NO_ID)).to_numpy(zero_copy_only=False)


def ids_array(ids: np.ndarray) -> pa.Array:
    """The reverse of ``ids_of``."""
    return pa.array(ids, pa.int64(), mask=ids == NO_ID)
