"""The editor's feeds as delivered: JSON files, of which some may be cut off or otherwise unreadable.

Layout below a delivery folder:

    usage_pages/**/*.json      one billing page per file
    daily_pages/**/*.json      one productivity pull per file
    hook_payloads/**/*.jsonl   one payload per line

A page counts only if its whole file is one JSON object, so a transfer that broke off
never gives half a page; files without a byte hold nothing and are passed over.  Fields that no table knows are ignored, absent ones are NULL,
and amounts are read as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from usagelens.functions.json import parse_json_text
from usagelens.schema import DAILY_PAGE_SCHEMA, HOOK_PAYLOAD_SCHEMA, USAGE_PAGE_SCHEMA
from usagelens.sources.tables import is_missing_path

#: Feed, its file names, whether a file is one record, and the columns of a record.
FEEDS = {
    "usage_pages": ("*.json", True, USAGE_PAGE_SCHEMA),
    "daily_pages": ("*.json", True, DAILY_PAGE_SCHEMA),
    "hook_payloads": ("*.jsonl", False, HOOK_PAYLOAD_SCHEMA),
}


def _texts(spark: SparkSession, root: str, pattern: str, whole: bool) -> DataFrame:
    """`file` and `text` of every file below `root`, or of every line; none for a missing folder."""
    try:
        found = spark.read.text(root, wholetext=whole, recursiveFileLookup=True, pathGlobFilter=pattern)
        return found.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("text"))
    except AnalysisException as exc:
        if is_missing_path(exc):
            return spark.createDataFrame([], "file string, text string")
        raise


def read_json_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """`file` and `record` of everything delivered for `feed`; `record` is NULL where the text is no JSON object.

    Blank lines between payloads are no records.
    """
    pattern, whole, schema = FEEDS[feed]
    found = _texts(spark, f"{folder.rstrip('/')}/{feed}", pattern, whole)
    if not whole:
        found = found.where(F.trim("text") != "")
    return found.select("file", _typed("text", schema).alias("record"))


def _typed(text: str, schema: StructType) -> Column:
    """`text` as a record if it is exactly one JSON object."""
    is_object = F.startswith(F.schema_of_variant(parse_json_text(text)), F.lit("OBJECT"))
    return F.when(is_object, F.from_json(text, schema))


def records(delivered: DataFrame) -> DataFrame:
    """The readable records of a feed under its table's columns."""
    return delivered.where(F.col("record").isNotNull()).select("record.*")


def unreadable(delivered: DataFrame) -> DataFrame:
    """`file` and the number of unreadable `records` in it, for the files that have any."""
    return delivered.where(F.col("record").isNull()).groupBy("file").agg(F.count(F.lit(1)).alias("records"))
