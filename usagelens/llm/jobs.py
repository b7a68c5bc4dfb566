"""Jobs that apply the text operators to the tables of a folder.

Each takes the session and a folder that holds `documents.parquet`, `pages.parquet`,
`embeddings.parquet` and `benchmark.parquet`, reads the whole table it works on and returns one row per
document, page, vector or piece, with digests in place of long contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.licences import scan_licences
from usagelens.llm.lines import drop_repeated_lines
from usagelens.llm.mixing import mix_sources
from usagelens.llm.neighbours import nearest_vectors
from usagelens.llm.packing import pack_documents
from usagelens.llm.quality import judge_quality
from usagelens.llm.ranking import rank_documents
from usagelens.llm.runs import collapse_runs, strongest_run
from usagelens.llm.simhash import near_duplicates
from usagelens.llm.substrings import remove_repeats
from usagelens.llm.vectors import near_vectors
from usagelens.llm.warc import read_records, write_archives
from usagelens.llm.wrappers import extract_articles
from usagelens.session import run_dir
from usagelens.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into training sequences, with a checksum of each piece's token ids."""
    pieces = pack_documents(_table(spark, folder, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back through their index."""
    archives = run_dir(spark, "archives")
    index = write_archives(spark, _table(spark, folder, "pages"), archives)
    records = read_records(index, archives)
    return records.select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts and whether the rules keep it."""
    return judge_quality(spark, _table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicates(spark, _table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of all sources by weight."""
    mix = mix_sources(spark, _table(spark, folder, "documents"))
    taken = F.col("rounds") * F.col("size") + F.col("part")
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licence phrases and notices of every document."""
    scan = scan_licences(spark, _table(spark, folder, "documents"))
    found = F.size("starts") > 0
    return scan.select(
        "doc_id",
        "n_words",
        F.size("starts").cast("long").alias("n_base"),
        F.when(found, F.array_min("starts")).cast("long").alias("first_word"),
        F.when(found, F.array_max("starts")).cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that no earlier passage of 20 words covers, as a checksum."""
    left = remove_repeats(spark, _table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier line is like."""
    return drop_repeated_lines(_table(spark, folder, "documents"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    articles = extract_articles(spark, _table(spark, folder, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's near-duplicate links and group, and whether it stands for its group."""
    groups = near_vectors(spark, _table(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs, the strongest of them, and checksums of all runs and of the text without repeats."""
    found = collapse_runs(docs).withColumn("strongest", strongest_run())
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.start",
        "strongest.length",
        "strongest.period",
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
        "n_words",
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth one."""
    return nearest_vectors(spark, _table(spark, folder, "embeddings"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best by their terms."""
    return rank_documents(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
