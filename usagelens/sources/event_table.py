"""The event table as written by this library: a landed base plus appended batches.

Layout under the table folder:

    appended/<version>/writer=<w>/batch_id=<id>/part-*.parquet   appended batches
    versions/v=<id>/event_date=<yyyy-MM-dd>/part-*.parquet        whole-table rebuilds
    commits/part-*.parquet                                       one row per finished rebuild
    folded/<version>/part-*.parquet                              batches that a compaction put into it
    keys-<n>/<version>/layer=<id>/bucket=<b>/part-*.parquet      producer keys, in n buckets by their hash
    layers-<n>/<version>/part-*.parquet                          finished layers of keys and the batches they hold
    replaced/<version>/by_batch=<id>/part-*.parquet              appended rows that an earlier copy took the place of

An append writes each batch into its own `batch_id` partition with dynamic
partition overwrite, so a retried batch replaces its earlier output instead
of adding to it, and keys of the batch being retried never count as stored.
Rows of a batch are sorted by time, so Parquet statistics let period filters
skip row groups; a batch is rebalanced into files of the advisory size, so a
small micro-batch writes one file.  Appends go on top of the current version
(`base` before the first rebuild); each writer (one per feed stream, say)
commits into its own folder, so concurrent writers never share a commit
directory.  A rebuild writes a complete new version, partitioned by UTC
date, and then commits one small row naming it; readers follow the newest
commit, so they see either the old table or the new one, never a partial
write.

An append looks up the keys of its batch.  After `index_keys` it reads only the
buckets these keys fall into, and the batches appended since; without, it reads the key
columns of the whole table, which costs less for a single append.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.operators.events import (
    ORDER_COLUMN,
    as_events,
    comparable_order,
    distinct_events,
    earliest_copies,
    new_events,
    stored_copies,
)
from usagelens.schema import EVENT_COLUMNS, EVENT_SCHEMA, STORED_EVENT_SCHEMA
from usagelens.session import stage, staging
from usagelens.sources.tables import read_if_there

WRITTEN_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("arrival", T.ArrayType(T.StringType()))])
APPENDED_SCHEMA = T.StructType(
    WRITTEN_SCHEMA.fields + [T.StructField("writer", T.StringType()), T.StructField("batch_id", T.StringType())]
)
KEY_COLUMNS = ["source", "ext_id", "arrival", "batch_id"]
KEY_SCHEMA = "source string, ext_id string, arrival array<string>, batch_id string, layer string, bucket int"
#: Stands for the rows below all appended batches.
BASE = "base"
COMMIT_SCHEMA = "version string, committed_at timestamp"


class EventTable:
    """A stored event table at `path`, optionally on top of a landed base table.

    Choose `key_buckets` so that a bucket holds some million keys.
    """

    def __init__(self, spark: SparkSession, path: str, base: str | None = None, key_buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base
        self.key_buckets = key_buckets

    def _try_read(self, path: str, schema) -> DataFrame | None:
        return read_if_there(self.spark, path, schema)

    def current_version(self) -> str | None:
        """The newest committed rebuild, or None before the first one."""
        commits = self._try_read(f"{self.path}/commits", COMMIT_SCHEMA)
        if commits is None:
            return None
        last = commits.orderBy(F.col("committed_at").desc(), F.col("version").desc()).first()
        return None if last is None else last["version"]

    def _appended_root(self, version: str | None) -> str:
        return f"{self.path}/appended/{version or 'base'}"

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], EVENT_SCHEMA)

    def base_events(self, version: str | None = None) -> DataFrame:
        """The table's rows before any append: the given or newest rebuild, else the landed base."""
        version = version or self.current_version()
        if version is not None:
            return as_events(self.spark.read.schema(EVENT_SCHEMA).parquet(f"{self.path}/versions/v={version}"))
        if self.base is not None:
            return as_events(self.spark.read.schema(STORED_EVENT_SCHEMA).parquet(self.base))
        return self._empty()

    def appended(self, exclude_batch: str | None = None, version: str | None = None) -> DataFrame:
        """Rows appended on top of the current version, with their `writer`, `batch_id` and `arrival`."""
        version = version or self.current_version()
        df = self._try_read(self._appended_root(version), APPENDED_SCHEMA)
        if df is None:
            return self.spark.createDataFrame([], APPENDED_SCHEMA)
        replaced = self._try_read(
            f"{self.path}/replaced/{version or BASE}", "source string, ext_id string, batch_id string, by_batch string"
        )
        if exclude_batch is not None:
            df = df.where(F.col("batch_id") != F.lit(exclude_batch))
            replaced = replaced and replaced.where(F.col("by_batch") != F.lit(exclude_batch))
        return df if replaced is None else df.join(replaced, ["source", "ext_id", "batch_id"], "left_anti").select(*df.columns)

    def read(self, exclude_batch: str | None = None) -> DataFrame:
        """Every stored event, event columns only."""
        version = self.current_version()
        return self.base_events(version).unionByName(as_events(self.appended(exclude_batch, version)))

    def append(self, batch: DataFrame, now: dt.datetime | str, batch_id: str | None = None,
               order: str = ORDER_COLUMN, writer: str = "jobs", earliest: bool = False) -> DataFrame:
        """Store the new events of `batch` and return the rows written, read back from storage.

        `batch` carries the arrival order column `order`.  Writing the same
        `batch_id` again replaces that batch's rows, so a retry is harmless; once a
        compaction holds the batch, a retry writes nothing.
        Batch ids must be unique across writers.

        With `earliest`, a row that arrived before the appended copy of its key takes that
        copy's place, so the order in which batches are appended does not matter.  Rows of
        the base and those that a compaction folded are never replaced.
        """
        batch_id = batch_id or uuid.uuid4().hex
        version = self.current_version()
        if not self._folded(version).where(F.col("batch_id") == batch_id).isEmpty():
            return self._empty()
        folder = f"{self._appended_root(version)}/writer={writer}"
        with staging(self.spark):
            rows, replaced = self._to_write(batch, now, version, batch_id, order, earliest)
            (
                rows.select(*WRITTEN_SCHEMA.names).withColumn("batch_id", F.lit(batch_id))
                .hint("rebalance", "batch_id")
                .sortWithinPartitions("ts")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(folder)
            )
            if replaced is not None and not replaced.isEmpty():
                replaced.write.mode("overwrite").parquet(f"{self.path}/replaced/{version or BASE}/by_batch={batch_id}")
        written = self._try_read(f"{folder}/batch_id={batch_id}", EVENT_SCHEMA)
        return self._empty() if written is None else as_events(written)

    def _to_write(self, batch: DataFrame, now: dt.datetime | str, version: str | None, batch_id: str | None,
                  order: str, earliest: bool) -> tuple[DataFrame, DataFrame | None]:
        """The rows of `batch` to store, with their `arrival`, and the keys and batches of the copies they replace."""
        rows = distinct_events(batch, now, order)
        ordered = order in batch.columns
        rows = rows.withColumn("arrival", comparable_order(rows, order) if ordered else F.lit(None).cast("array<string>"))
        layers, held = self._layers(version)
        if not layers and not earliest:
            return new_events(rows, self.base_events(version).unionByName(as_events(self.appended(batch_id, version)))), None
        rows = stage(self.spark, rows.drop(order), "batch_events")
        stored = self._stored_keys(rows, version, batch_id, layers, held)
        if not earliest:
            return new_events(rows, stored), None
        # Staged, so that the rows written and the copies they replace follow from the same keys.
        chosen = earliest_copies(rows, stage(self.spark, stored_copies(rows, stored), "stored_copies"))
        return chosen, chosen.select("source", "ext_id", F.explode("stale").alias("batch_id"))

    def with_waiting(self, batch: DataFrame, now: dt.datetime | str, order: str = ORDER_COLUMN) -> DataFrame:
        """The appended events as they would be if `batch` were appended too, by earliest copies."""
        rows, replaced = self._to_write(batch, now, self.current_version(), None, order, earliest=True)
        kept = self.appended().join(replaced, ["source", "ext_id", "batch_id"], "left_anti")
        return as_events(kept).unionByName(as_events(rows))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("source", "ext_id"), F.lit(self.key_buckets)).cast("int")

    def _layers(self, version: str | None) -> tuple[list[str], list[str]]:
        """The finished layers of the key table, and the batches whose keys they hold."""
        found = self._try_read(f"{self.path}/layers-{self.key_buckets}/{version or BASE}", "layer string, batch_id string")
        rows = [] if found is None else found.collect()
        return sorted({r.layer for r in rows}), sorted({r.batch_id for r in rows})

    def _stored_keys(self, rows: DataFrame, version: str | None, exclude_batch: str | None,
                     layers: list[str], held: list[str]) -> DataFrame:
        """`KEY_COLUMNS` of all stored copies that may share a key with `rows`."""
        recent = self.appended(exclude_batch, version).where(F.col("ext_id").isNotNull() & ~F.col("batch_id").isin(held))
        if not layers:
            base = self.base_events(version).where(F.col("ext_id").isNotNull())
            return recent.select(*KEY_COLUMNS).unionByName(
                base.select("source", "ext_id", F.lit(None).cast("array<string>").alias("arrival"), F.lit(BASE).alias("batch_id"))
            )
        buckets = [r[0] for r in rows.where(F.col("ext_id").isNotNull()).select(self._bucket()).distinct().collect()]
        keys = self.spark.read.schema(KEY_SCHEMA).parquet(f"{self.path}/keys-{self.key_buckets}/{version or BASE}")
        keys = keys.where(F.col("layer").isin(layers) & F.col("bucket").isin(buckets))
        if exclude_batch is not None:
            keys = keys.where(F.col("batch_id") != F.lit(exclude_batch))
        return keys.select(*KEY_COLUMNS).unionByName(recent.select(*KEY_COLUMNS))

    def index_keys(self) -> None:
        """Bring the key table up to date: add a layer with the keys that no layer holds yet.

        Worth it before many small appends, and again every some dozen of them.  A layer
        counts once it is finished, so readers and writers may go on meanwhile.  Do not
        index a batch whose append may still be retried with other rows.
        """
        version = self.current_version()
        _, held = self._layers(version)
        keys = self.appended(version=version).where(~F.col("batch_id").isin(held))
        batches = [r.batch_id for r in keys.select("batch_id").distinct().collect()]
        keys = keys.where(F.col("batch_id").isin(batches)).select(*KEY_COLUMNS)
        if BASE not in held:
            batches.append(BASE)
            base = self.base_events(version).select("source", "ext_id")
            keys = keys.unionByName(
                base.select("*", F.lit(None).cast("array<string>").alias("arrival"), F.lit(BASE).alias("batch_id"))
            )
        if not batches:
            return
        layer, root = uuid.uuid4().hex, f"{self.key_buckets}/{version or BASE}"
        (
            keys.where(F.col("ext_id").isNotNull()).withColumn("bucket", self._bucket())
            .hint("rebalance", "bucket")
            .write.partitionBy("bucket").parquet(f"{self.path}/keys-{root}/layer={layer}")
        )
        finished = self.spark.createDataFrame([(layer, batch) for batch in batches], "layer string, batch_id string")
        finished.coalesce(1).write.mode("append").parquet(f"{self.path}/layers-{root}")

    def _folded(self, version: str | None) -> DataFrame:
        """Ids of the batches that compactions put into `version`."""
        found = self._try_read(f"{self.path}/folded/{version}", "batch_id string") if version else None
        return self.spark.createDataFrame([], "batch_id string") if found is None else found

    def compact(self) -> DataFrame:
        """Fold the appended batches into one new version, partitioned by date.

        Readers keep seeing the same rows throughout.  Run it while no writer
        appends: batches appended during the rewrite belong to the old version.
        """
        before = self.current_version()
        indexed, _ = self._layers(before)
        batches = self.appended(version=before).select("batch_id").distinct().unionByName(self._folded(before))
        rows = self.replace(self.read(), batches)
        if indexed:
            self.index_keys()
        return rows

    def replace(self, rows: DataFrame, batches: DataFrame | None = None) -> DataFrame:
        """Replace the whole table by `rows`; readers switch only once the new version is complete.

        `batches` lists the appended batches that `rows` hold.
        """
        version = uuid.uuid4().hex
        if batches is not None:
            batches.write.parquet(f"{self.path}/folded/{version}")
        (
            as_events(rows).withColumn("event_date", F.date_format("ts", "yyyy-MM-dd"))
            .hint("rebalance", "event_date")
            .write.mode("errorifexists")
            .partitionBy("event_date")
            .parquet(f"{self.path}/versions/v={version}")
        )
        committed = self.spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc))], COMMIT_SCHEMA)
        committed.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return self.read()


def append_events(batch: DataFrame, path: str, now: dt.datetime | str, base: str | None = None,
                  batch_id: str | None = None) -> DataFrame:
    """Store the new events of `batch` in the event table at `path`; return the rows written.

    Rows lacking a required field are dropped, the first arrival of each
    (source, ext_id) is kept, keys already stored are dropped, and keyless
    rows always pass.  Offering the same `batch_id` again replaces that
    batch's rows.
    """
    return EventTable(batch.sparkSession, path, base).append(batch, now, batch_id)


__all__ = ["EVENT_COLUMNS", "EventTable", "append_events"]
