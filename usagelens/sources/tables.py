"""Landed tables in a folder, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from usagelens.schema import (
    DAILY_PAGE_SCHEMA,
    HOOK_PAYLOAD_SCHEMA,
    SESSION_USER_SCHEMA,
    STORED_EVENT_SCHEMA,
    TRANSCRIPT_LINE_SCHEMA,
    USAGE_PAGE_SCHEMA,
)


def table_path(root: str, name: str) -> str:
    """Where table `name` lives inside the landing folder `root`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def is_missing_path(error: Exception) -> bool:
    """Whether a read failed because nothing is stored there yet, and for no other reason."""
    return "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error)


def read_if_there(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at `path`, or None if nothing is stored there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if is_missing_path(error):
            return None
        raise


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Scan a stored event table with its fixed schema; an empty table is valid."""
    return _read(spark, path, STORED_EVENT_SCHEMA)


def read_transcript_lines(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, TRANSCRIPT_LINE_SCHEMA)


def read_hook_table(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, HOOK_PAYLOAD_SCHEMA)


def read_usage_page_table(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, USAGE_PAGE_SCHEMA)


def read_daily_page_table(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, DAILY_PAGE_SCHEMA)


def read_session_user_table(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, SESSION_USER_SCHEMA)
