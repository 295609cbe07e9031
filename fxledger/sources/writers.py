"""Writing tables: Parquet tables, delimited text and published outputs.

Outputs are written into the shared work folder (see ``tables.shared_work_dir``)
or a caller-chosen path, never into a machine-local folder on a cluster.  A job
that must not leave partial tables writes into a staging folder first and then
publishes each table with a file-system rename.
"""

from __future__ import annotations

import os
import shutil
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


#: Rows of one part file of delimited text, which a single task may have to read.
ROWS_PER_TEXT_FILE = 200_000

#: How delimited text shows dates, times and quotes, for writing and for reading.
_TEXT_FORMAT = {"escape": '"', "dateFormat": "yyyy-MM-dd",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, optionally partitioned; fails if ``path`` exists by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_counted(df: DataFrame, path: str, label: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> int:
    """Write ``df`` and return its row count, measured during the write itself."""
    obs = Observation(label)
    write_parquet(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, mode,
                  partition_by)
    return int(obs.get["rows"])


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def publish(spark: SparkSession, staged: str, final: str, replaced: str | None = None) -> None:
    """Move a fully written table from ``staged`` to ``final`` in one rename.

    A table already there is an error, unless ``replaced`` names a place to move it to.
    """
    if path_exists(spark, final):
        if replaced is None:
            raise FileExistsError(final)
        _move(spark, final, replaced)
    try:
        _move(spark, staged, final)
    except Exception:
        if replaced is not None and path_exists(spark, replaced):
            _move(spark, replaced, final)
        raise


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, src = _hadoop_fs(spark, source)
    _, dst = _hadoop_fs(spark, target)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the data files in a written folder (not Spark's marker files)."""
    fs, jpath = _hadoop_fs(spark, folder)
    names = [st.getPath().getName() for st in fs.listStatus(jpath)]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def write_delimited(df: DataFrame, path: str, sep: str = "|", header: bool = True,
                    single_file: bool = True) -> None:
    """Write ``df`` as delimited text, failing if ``path`` already exists.

    Values holding the delimiter, quotes or line breaks are quoted, NULL is an
    empty field and an empty text is written as ``""`` so the two stay apart.
    Every partition writes its own parts, of at most ``ROWS_PER_TEXT_FILE`` rows.  With
    ``single_file`` they are then joined into one file, which appears when it is complete.
    Only where the store cannot do that, as with object stores, one task writes all rows.
    """
    if not single_file:
        _write_text(df, path, sep, header, ROWS_PER_TEXT_FILE)
        return
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(path)
    fs, target = _hadoop_fs(spark, path)
    parent = fs.makeQualified(target).getParent()
    fs.mkdirs(parent)
    if not _joins_files(spark, parent):
        _write_text(df.repartition(1), path, sep, header)
        return
    staged = _child(spark, parent, f"_staging-{uuid.uuid4().hex}")
    folder, first = str(staged), []
    try:
        if header:
            _write_text(spark.createDataFrame([], df.schema).coalesce(1), folder, sep, True)
            first = list_data_files(spark, folder)
        _write_text(df, folder, sep, False, mode="append")
        _join_files(spark, folder, first)
        publish(spark, folder, path)
    except Exception:
        fs.delete(staged, True)
        raise


def _write_text(df: DataFrame, path: str, sep: str, header: bool, rows_per_file: int = 0,
                mode: str = "errorifexists") -> None:
    (df.write.mode(mode)
        .options(**_TEXT_FORMAT)
        .option("maxRecordsPerFile", rows_per_file)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("sep", sep)
        .option("header", header)
        .option("quoteAll", False)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .csv(path))


def _store_of(spark: SparkSession, folder: str):
    """The file system that really holds ``folder``, and its path there."""
    fs, jpath = _hadoop_fs(spark, folder)
    return _hadoop_fs(spark, str(fs.resolvePath(jpath)))


def _joins_files(spark: SparkSession, folder) -> bool:
    """Whether files in ``folder`` can be joined without one process copying them all."""
    fs, jpath = _store_of(spark, str(folder))
    if fs.getUri().getScheme() == "file":
        return True
    status = fs.getFileStatus(jpath)
    return (fs.hasPathCapability(jpath, "fs.capability.paths.concat")
            and not status.isEncrypted() and not status.isErasureCoded())


def _join_files(spark: SparkSession, folder: str, first: list[str]) -> None:
    """Join the data files in ``folder`` into one, those named in ``first`` at its beginning.

    A store that can join files does so itself.  In a mounted folder each part is copied
    to its place in the whole by a task of its own.
    """
    fs, jpath = _store_of(spark, folder)
    names = first + [n for n in list_data_files(spark, folder) if n not in first]
    parts = [fs.getFileStatus(_child(spark, jpath, name)) for name in names]
    if fs.getUri().getScheme() == "file":
        _copy_together(spark, f"{jpath.toUri().getPath()}/part-{uuid.uuid4().hex}.csv",
                       [(part.getPath().toUri().getPath(), part.getLen()) for part in parts])
        spare = parts
    else:
        # Empty files cannot be joined.
        whole, *rest = [part for part in parts if part.getLen()] or parts[:1]
        if rest:
            gateway = spark.sparkContext._gateway
            sources = gateway.new_array(gateway.jvm.org.apache.hadoop.fs.Path, len(rest))
            for i, part in enumerate(rest):
                sources[i] = part.getPath()
            fs.concat(whole.getPath(), sources)
        spare = [part for part in parts if not part.getLen() and part is not whole]
    for part in spare:
        fs.delete(part.getPath(), False)


def _copy_together(spark: SparkSession, whole: str, parts: list[tuple[str, int]]) -> None:
    """Make the file ``whole`` of ``parts``, given with their sizes, in a mounted folder."""
    places, end = [], 0
    for part, size in parts:
        places.append((part, end))
        end += size
    with open(whole, "xb") as out:
        out.truncate(end)

    def copy(place: tuple[str, int]) -> None:
        # Opened for writing only: a network mount may else write back what it read around
        # this part, over what other tasks have written there.
        with open(place[0], "rb") as part, os.fdopen(os.open(whole, os.O_WRONLY), "wb") as out:
            out.seek(place[1])
            shutil.copyfileobj(part, out, 1 << 20)

    spark.sparkContext.parallelize(places, len(places)).foreach(copy)


def _child(spark: SparkSession, folder, name: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, name)


def read_delimited(spark: SparkSession, path: str, schema, sep: str = "|",
                   header: bool = True, line_breaks: bool = True) -> DataFrame:
    """Read delimited text written by ``write_delimited`` with a declared schema.

    An empty field reads as NULL and a quoted empty field as an empty text.  Files whose
    header differs from the schema are an error.

    Values may hold line breaks, so each file is read from its beginning by one task.
    Where none does, say so with ``line_breaks=False``: a large file is then read in
    parts by many tasks.  A value with a line break is an error in that case.
    ``read_large_file`` reads a single file in parts either way.
    """
    return (spark.read.schema(schema)
            .options(**_reading(sep))
            .option("header", header)
            .option("multiLine", line_breaks)
            .option("enforceSchema", not header)
            .csv(path))


def _reading(sep: str) -> dict[str, str]:
    # The reader reports an unquoted empty field as the text of nullValue, and takes that for
    # NULL.  It is new for each call, so that no value can be equal to it.
    return _TEXT_FORMAT | {"sep": sep, "emptyValue": "", "nullValue": uuid.uuid4().hex,
                           "mode": "FAILFAST"}


def read_large_file(spark: SparkSession, path: str, schema: StructType,
                    sep: str = "|") -> DataFrame:
    """Read one delimited file with a header in parts, though values may hold line breaks.

    ``path`` is the file, or a folder with no other data file.  A line break belongs to a
    value where an odd number of quotes stands before it, so quotes are counted first: that
    tells for the beginning of each part whether it lies inside a value.  A value that goes
    on in the next part is read whole with the part in which its row begins.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_block_start").alias("start"),
        (F.col("_metadata.file_block_start") + F.col("_metadata.file_block_length")).alias("end"),
        F.monotonically_increasing_id().alias("line"))
    odd = F.length(F.translate("value", '"', "")) % 2 != F.length("value") % 2
    parts = lines.groupBy("start", "end").agg(
        F.count_if(odd).alias("odd"), F.min(F.when(odd, F.col("line"))).alias("closes"),
        F.bool_or(F.contains("value", F.lit("\r"))).alias("returns")).orderBy("start").collect()
    if not any(part["odd"] or part["returns"] for part in parts):
        return read_delimited(spark, path, schema, sep, line_breaks=False)

    read_delimited(spark, path, schema, sep).head(1)  # an error if the header differs
    inside, began = {}, {}  # of parts that begin inside a value; where the part of its row ends
    open_since = None
    for part in parts:
        inside[part["start"]] = open_since is not None
        if open_since is not None:
            began[part["start"]] = (open_since, part["closes"])
        if part["odd"] % 2:
            open_since = part["end"] if open_since is None else None
        elif part["odd"] and open_since is not None:
            open_since = part["end"]
    rest: dict[int, list[str]] = {}
    if began:
        ends = spark.createDataFrame([(s, e, c) for s, (e, c) in began.items()],
                                     "start long, row_part long, closes long")
        heads = lines.join(F.broadcast(ends), "start").filter(
            F.col("closes").isNull() | (F.col("line") <= F.col("closes")))
        for row in heads.orderBy("start", "line").select("row_part", "value").collect():
            rest.setdefault(row["row_part"], []).append(row["value"])
    rows = lines.select("value", "start", "end").mapInArrow(
        _whole_rows(inside, rest), "value string")
    return rows.select(F.from_csv("value", schema.toDDL(), _reading(sep) | {
        "lineSep": "\n", "multiLine": "true"}).alias("row")).select("row.*")


def _whole_rows(inside: dict[int, bool], rest: dict[int, list[str]]):
    """Join the lines of each row of a delimited file, leaving out its header.

    ``inside`` tells by the place where a part begins whether that is inside a value, and
    ``rest`` has, by the place where a part ends, the lines that its last row still lacks.
    """
    def join(batches):
        import pyarrow as pa

        at = end = None
        row: list[str] = []
        skip = header = False
        for batch in batches:
            rows = []
            for value, start, stop in zip(*(column.to_pylist() for column in batch.columns)):
                if start != at:
                    if row and not header:
                        rows.append("\n".join(row + rest[end]))
                    at, end, row, skip, header = start, stop, [], inside[start], start == 0
                odd = value.count('"') % 2 == 1
                if skip:
                    skip = not odd
                    continue
                row.append(value)
                if odd == (len(row) > 1):  # the row ends with this line
                    if not header and row != [""]:
                        rows.append("\n".join(row))
                    row, header = [], False
            yield pa.record_batch([pa.array(rows, pa.string())], ["value"])
        if row and not header:
            yield pa.record_batch([pa.array(["\n".join(row + rest[end])])], ["value"])

    return join


def read_by_header(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   line_breaks: bool = True) -> DataFrame:
    """The columns of ``schema`` from delimited text, found by the names in its header.

    Their order does not matter, and other columns are left out.  A missing column or a
    value of another type is an error.  ``line_breaks`` is as in ``read_delimited``.
    """
    names = spark.read.option("header", True).option("sep", sep).option("escape", '"').csv(
        path).columns
    missing = [name for name in schema.fieldNames() if name not in names]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    types = {field.name: field.dataType for field in schema}
    found = StructType([StructField(n, types.get(n, StringType()), True) for n in names])
    return read_delimited(spark, path, found, sep, line_breaks=line_breaks).select(
        *schema.fieldNames())
