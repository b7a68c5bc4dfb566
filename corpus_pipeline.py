"""From raw documents to packed training sequences, one written table per stage.

`STAGES` lists the stages in order.  Each takes the session, the documents that the
stage before kept, and the folder of input tables, and returns documents with the
same columns; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.llm.lines import drop_repeated_lines, with_lines_left
from usagelens.llm.mixing import apply_mix, mix_sources
from usagelens.llm.packing import pack_documents
from usagelens.llm.quality import judge_quality, keep_good
from usagelens.llm.simhash import keep_first, near_duplicates
from usagelens.session import stage
from usagelens.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs, judge_quality(spark, docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier line is like; those with no word left go."""
    return with_lines_left(docs, drop_repeated_lines(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every near-duplicate group."""
    return keep_first(docs, near_duplicates(spark, docs))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return apply_mix(docs, mix_sources(spark, docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents, placed in training sequences, with their token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table in `sf_dir`, each written before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, step in STAGES:
        docs = stage(spark, step(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
