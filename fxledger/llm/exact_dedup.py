"""Exact copies found by sorting the documents by content.

Sampled splitters deal the normalised texts into ranges, each range is sorted
outside memory where it must be, and equal texts then stand next to each other.
Comparing each text with its neighbour gives runs of copies; the smallest id of a
run stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.batches import NO_ID, id_and_text, ids_array, ids_of
from fxledger.llm.rows import keep_first_of_groups
from fxledger.sources.tables import shared_work_dir

#: Leading characters that order the texts; the digest of the whole text breaks
#: ties, so that the splitters gathered from the sample stay short.
HEAD_CHARS = 32

_MARKED = ("doc_id long, keep_id long, group_size long, kept boolean, "
           "text_sha256 string, edge boolean")


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: which document of its group of equal texts stays.

    Texts are equal when identical after each run of ASCII white space is replaced
    by one space; NULL counts as empty.  Returns ``doc_id``, ``keep_id`` (smallest
    id of the group), ``group_size``, ``kept`` and ``text_sha256`` (of the
    normalised text).  A missing id sorts after all others and comes back missing.
    Of rows that repeat id and text, one is kept.  No rows give no rows.

    The id is part of the sort key, so a group with a large share of all rows spans
    several ranges.  Only the first and the last run of a range can go on in
    another one; these, at most two for each range, are joined by broadcast.
    """
    shared_work_dir(docs.sparkSession)
    content = F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")
    order = ("head", "text_sha256", "rank")
    ranges = (id_and_text(docs, id_col, text_col)
              .select("doc_id", content.alias("content"))
              .select("doc_id", "content",
                      F.substring("content", 1, HEAD_CHARS).alias("head"),
                      F.sha2(F.col("content").cast("binary"), 256).alias("text_sha256"),
                      F.coalesce("doc_id", F.lit(int(NO_ID))).alias("rank"))
              .repartitionByRange(*order)
              .sortWithinPartitions(*order)
              .select("doc_id", "content", "text_sha256"))
    runs = ranges.mapInArrow(_runs_of_equal_texts, _MARKED).checkpoint()
    edges = (runs.where("edge AND kept").groupBy("text_sha256")
             .agg(F.min("keep_id").alias("first_id"), F.sum("group_size").alias("whole_size")))
    return (runs.join(F.broadcast(edges), "text_sha256", "left")
            .select("doc_id",
                    F.coalesce("first_id", "keep_id").alias("keep_id"),
                    F.coalesce("whole_size", "group_size").alias("group_size"),
                    (F.col("kept") & (F.col("first_id").isNull()
                                      | F.col("keep_id").eqNullSafe(F.col("first_id"))))
                    .alias("kept"),
                    "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each different text, with all its columns.

    Of rows with equal texts that with the smallest id stays; see ``rows`` for missing and
    repeated ids.
    """
    def groups(numbered: DataFrame, row: str) -> DataFrame:
        return mark_exact_copies(numbered, row, text_col).select("doc_id", "keep_id")

    return keep_first_of_groups(docs, groups, id_col)


def _runs_of_equal_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring equal texts in one sorted range.

    Only ids are held while a run lasts, and only the last text of a batch is kept
    for the comparison with the next.
    """
    last_text = None
    open_ids: list[np.ndarray] = []
    open_digest = ""
    first = True
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, text = ids_of(batch.column("doc_id")), batch.column("content")
        digests = batch.column("text_sha256")
        new = np.ones(len(ids), bool)
        new[1:] = ~pc.equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        new[0] = last_text is None or text[0].as_py() != last_text
        last_text = text[-1].as_py()
        starts = np.flatnonzero(new)
        if not len(starts):
            open_ids.append(ids)
            continue
        if open_ids or starts[0]:
            open_ids.append(ids[:starts[0]])
            yield from _run_rows(np.concatenate(open_ids), open_digest, first)
            first = False
        if len(starts) > 1:
            closed = slice(starts[0], starts[-1])
            bounds = starts[:-1] - starts[0]
            sizes = np.diff(starts)
            keep = np.repeat(np.minimum.reduceat(ids[closed], bounds), sizes)
            edge = np.zeros(len(keep), bool)
            edge[:sizes[0]] = first
            first = False
            yield _rows(ids[closed], keep, np.repeat(sizes, sizes), new[closed],
                        digests[starts[0]:starts[-1]], edge)
        open_ids, open_digest = [ids[starts[-1]:]], digests[int(starts[-1])].as_py()
    if open_ids:
        yield from _run_rows(np.concatenate(open_ids), open_digest, True)


def _run_rows(ids: np.ndarray, digest: str, edge: bool,
              rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """The rows of one run, in batches."""
    keep, size = ids.min(), len(ids)
    for start in range(0, size, rows):
        part = ids[start:start + rows]
        n = len(part)
        yield _rows(part, np.full(n, keep), np.full(n, size), np.arange(start, start + n) == 0,
                    pa.array([digest] * n, pa.string()), np.full(n, edge))


def _rows(ids, keep, size, kept, digests, edge) -> pa.RecordBatch:
    return pa.record_batch([ids_array(ids), ids_array(keep), pa.array(size, pa.int64()),
                            pa.array(kept), digests.cast(pa.string()), pa.array(edge)],
                           names=["doc_id", "keep_id", "group_size", "kept", "text_sha256",
                                  "edge"])
