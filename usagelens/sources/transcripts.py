"""Transcript lines: from JSONL files or a landed table to parsed records."""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

from usagelens.functions.json import parse_json_text
from usagelens.sources.tables import is_missing_path


def read_transcript_files(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every `*.jsonl` file under `root`, numbered in file order.

    Returns `transcript_id` (the file path), `line_no` (0-based position in the
    file) and `line`.  Large files are split across tasks; line numbers come from
    per-split line counts and a prefix sum over the splits of each file, so no
    task has to hold a whole file.  A missing folder gives no rows.
    """
    try:
        raw = (
            spark.read.option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.jsonl")
            .text(root)
        )
    except AnalysisException as exc:
        if is_missing_path(exc):
            return spark.createDataFrame([], "transcript_id string, line_no bigint, line string")
        raise
    rows = raw.select(
        F.col("_metadata.file_path").alias("transcript_id"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mono"),
        F.col("value").alias("line"),
    )
    splits = rows.groupBy("transcript_id", "block").agg(
        F.min("mono").alias("first_mono"), F.count(F.lit(1)).alias("n")
    )
    by_file = Window.partitionBy("transcript_id").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "transcript_id", "block", "first_mono",
        F.coalesce(F.sum("n").over(by_file), F.lit(0)).alias("offset"),
    )
    return rows.join(offsets, ["transcript_id", "block"]).select(
        "transcript_id",
        (F.col("offset") + F.col("mono") - F.col("first_mono")).alias("line_no"),
        "line",
    )


#: Bytes of a file that one read covers.
SLICE_BYTES = 16 << 20
_SENT_BYTES = 4 << 20
_LINES = pa.schema([("transcript_id", pa.string()), ("line_no", pa.int64()), ("position", pa.int64()), ("line", pa.binary())])


def _lines_in(path: str, start: int, first: int, last: int, length: int) -> Iterator[tuple[int, int, bytes]]:
    """Place, end and text of the ended lines that begin in `first` to `last` of a file whose unread part is `start` to `length`."""
    store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    with store.open_input_file(name) as source:
        # A line may begin right where the slice does, so the byte before it is read too.
        at = first if first == start else first - 1
        source.seek(at)
        reader = io.BufferedReader(source, 1 << 20)
        if first != start:
            at += len(reader.readline())
        while at < last:
            line = reader.readline(length - at)
            if not line.endswith(b"\n"):
                return
            yield at, at + len(line), line[:-1]
            at += len(line)


def transcript_files(spark: SparkSession, root: str) -> DataFrame:
    """`transcript_id` (the path) and `length` of every `*.jsonl` file under `root`; none for a missing folder.

    Spark plans a task for every few files, as if it read them; looking up their lengths
    takes no more tasks than there are cores.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.jsonl")
    try:
        files = found.load(root).select(F.col("path").alias("transcript_id"), "length")
        return files.coalesce(spark.sparkContext.defaultParallelism)
    except AnalysisException as exc:
        if is_missing_path(exc):
            return spark.createDataFrame([], "transcript_id string, length bigint")
        raise


def read_lines_from(files: DataFrame) -> DataFrame:
    """The complete lines of `files` (`transcript_id`, `length`) from the byte `start` on.

    Returns `transcript_id`, `line_no` (the byte where the line begins), `position` (the
    byte after it) and `line`.  Text that no line feed has ended yet is left for later.
    Large files are read in slices, each by a task of its own.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for file in batch.to_pylist():
                for at, position, line in _lines_in(*file.values()):
                    rows.append((file["transcript_id"], at, position, line))
                    size += len(line)
                    if size >= _SENT_BYTES:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _LINES)], schema=_LINES)
                        rows, size = [], 0
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _LINES)], schema=_LINES)

    first = F.explode(F.sequence("start", F.col("length") - 1, F.lit(SLICE_BYTES))).alias("first")
    slices = files.where("start < length").select("transcript_id", "start", first, "length")
    slices = slices.select("transcript_id", "start", "first", F.least(F.col("first") + SLICE_BYTES, "length").alias("last"), "length")
    # Slices are tiny as rows, so their number has to say how many tasks read them.
    tasks = files.agg(F.sum(F.greatest(F.lit(0), F.col("length") - F.col("start")))).first()[0] or 0
    spread = slices.repartition(min(10_000, max(files.sparkSession.sparkContext.defaultParallelism, tasks // SLICE_BYTES)))
    read_lines = spread.mapInArrow(read, "transcript_id string, line_no long, position long, line binary")
    return read_lines.withColumn("line", F.col("line").cast("string"))


def read_transcripts(lines: DataFrame) -> DataFrame:
    """Parsed transcript records, one per distinct (transcript_id, line_no).

    Blank lines and malformed JSON give no row and raise no error.  A repeated
    key keeps its last value (see `usagelens.session.configure`).
    """
    return (
        lines.dropDuplicates(["transcript_id", "line_no"])
        .select("transcript_id", "line_no", parse_json_text("line").alias("record"))
        .where(F.col("record").isNotNull())
    )
