"""Event-table rules: writer defaults, producer-key deduplication, validation, counts.

A stored event is identified by (source, ext_id) when `ext_id` is set: the
first write of a key wins and later copies are dropped, while events without
a key never collide.  Both rules run as set operations: an anti join against
the stored keys and a grouped minimum by arrival order, which Spark combines
map-side, so a key repeated by millions of copies never lands in one task
as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.functions.json import parse_json_text
from usagelens.operators.filters import as_instant
from usagelens.schema import COUNTERS, EVENT_COLUMNS, EVENT_KINDS, EVENT_SCHEMA, REQUIRED_COLUMNS, SOURCES

ORDER_COLUMN = "_order"


def with_event_defaults(df: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Complete partial events: `ts` becomes `now`, counters 0, `meta` '{}', absent fields NULL.

    Columns outside the event schema are kept after the event columns.
    """
    instant = as_instant(now)
    cols: list[Column] = []
    for field in EVENT_SCHEMA.fields:
        name = field.name
        present = name in df.columns
        value = F.col(name) if present else F.lit(None)
        if name == "ts":
            value = F.coalesce(value, F.lit(instant))
        elif name in COUNTERS:
            value = F.coalesce(value, F.lit(0))
        elif name == "meta":
            value = F.coalesce(value, F.lit("{}"))
        cols.append(value.cast(field.dataType).alias(name))
    extra = [c for c in df.columns if c not in EVENT_COLUMNS]
    return df.select(*cols, *extra)


def has_required(df: DataFrame) -> Column:
    cond = F.lit(True)
    for name in REQUIRED_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    return cond


def stored_keys(existing: DataFrame) -> DataFrame:
    """The (source, ext_id) pairs already stored."""
    return existing.where(F.col("ext_id").isNotNull()).select("source", "ext_id")


def new_events(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Batch rows whose (source, ext_id) is not stored; rows without a key always pass.

    Keyless rows go around the join, so they neither shuffle nor skew it.
    The stored keys are first matched against the batch's distinct keys: for
    a micro-batch that side is small, and adaptive execution broadcasts it
    once its measured size is under the broadcast threshold, so the stored
    keys are filtered where they are read instead of being shuffled; a large
    batch gets a sort-merge join.  The keys found are at most the batch's.
    """
    keyed = batch.where(F.col("ext_id").isNotNull())
    batch_keys = keyed.select("source", "ext_id").distinct()
    found = stored_keys(existing).join(batch_keys, ["source", "ext_id"], "inner")
    fresh = keyed.join(found, ["source", "ext_id"], "left_anti").select(*batch.columns)
    return fresh.unionByName(batch.where(F.col("ext_id").isNull()))


def first_arrivals(batch: DataFrame, order: str = ORDER_COLUMN) -> DataFrame:
    """For each (source, ext_id), the row with the smallest `order`; keyless rows all stay.

    `order` is any orderable column, usually a struct of arrival fields.  The
    minimum is a grouped aggregate, combined map-side before the shuffle.
    """
    payload = [c for c in batch.columns if c not in ("source", "ext_id", order)]
    keyed = (
        batch.where(F.col("ext_id").isNotNull())
        .groupBy("source", "ext_id")
        .agg(F.min(F.struct(F.col(order).alias("o"), F.struct(*payload).alias("p"))).alias("_first"))
        .select("source", "ext_id", F.col("_first.o").alias(order), "_first.p.*")
        .select(*batch.columns)
    )
    return keyed.unionByName(batch.where(F.col("ext_id").isNull()))


def events_to_write(batch: DataFrame, existing: DataFrame, now: dt.datetime | str,
                    order: str = ORDER_COLUMN) -> DataFrame:
    """The rows an append stores: defaults applied, rows lacking a required field dropped,
    the first arrival per key kept, and keys already stored removed.

    `batch` carries the arrival order column `order`; without it the order
    in which the rows are read is their arrival order.  The result keeps it.
    """
    return new_events(distinct_events(batch, now, order), existing)


def distinct_events(batch: DataFrame, now: dt.datetime | str, order: str = ORDER_COLUMN) -> DataFrame:
    """The storable rows of `batch`, each key once: `events_to_write` for an empty table."""
    if order not in batch.columns:
        batch = batch.withColumn(order, F.monotonically_increasing_id())
    return first_arrivals(with_event_defaults(batch, now).where(has_required(batch)), order)


def comparable_order(rows: DataFrame, order: str = ORDER_COLUMN) -> Column:
    """The arrival order as texts that compare alike, whatever fields it has.

    Stored with an event, it tells later batches whether their copy of the event came
    first.  Whole numbers and times become digits of equal length.
    """
    kind = rows.schema[order].dataType
    fields = [(F.col(order)[f.name], f.dataType) for f in kind] if isinstance(kind, T.StructType) else [(F.col(order), kind)]

    def text(value: Column, of: T.DataType) -> Column:
        if isinstance(of, T.StringType):
            return value
        number = F.unix_micros(value) if isinstance(of, T.TimestampType) else value
        return F.lpad((number.cast("decimal(20,0)") + F.lit(str(1 << 63)).cast("decimal(20,0)")).cast("string"), 20, "0")

    return F.array(*[F.coalesce(text(value, of), F.lit("")) for value, of in fields])


def stored_copies(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Per key of `rows` that is stored: when its first copy arrived, whether it is `fixed`, and the batches that hold it.

    `stored` carries `arrival` (see `comparable_order`); a key stored without one is fixed.
    """
    keys = rows.where(F.col("ext_id").isNotNull()).select("source", "ext_id").distinct()
    return stored.join(keys, ["source", "ext_id"]).groupBy("source", "ext_id").agg(
        F.min("arrival").alias("first"), F.bool_or(F.col("arrival").isNull()).alias("fixed"),
        F.collect_set("batch_id").alias("stale"),
    )


def earliest_copies(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """`rows` that are new or came before every stored copy, with the batches of those copies as `stale`.

    `copies` are the `stored_copies` of `rows`; those that are fixed stay as they are.
    Rows without a key always pass.
    """
    keyed = rows.where(F.col("ext_id").isNotNull())
    better = F.col("fixed").isNull() | (~F.col("fixed") & (F.col("arrival") < F.col("first")))
    chosen = keyed.join(copies, ["source", "ext_id"], "left").where(better).select(*rows.columns, "stale")
    return chosen.unionByName(
        rows.where(F.col("ext_id").isNull()).withColumn("stale", F.lit(None).cast("array<string>"))
    )


def transcript_report(batch: DataFrame, written: DataFrame) -> DataFrame:
    """Events sent and inserted per transcript: `batch` as offered, with its arrival order, `written` as stored.

    A key belongs to the transcript it arrived from first.  Rows without a key are always stored.
    """
    rows = batch.select("source", "ext_id", "event", ORDER_COLUMN)
    keyed = first_arrivals(rows.where(F.col("ext_id").isNotNull()))
    stored = keyed.join(stored_keys(written), ["source", "ext_id"], "left_semi").select(ORDER_COLUMN)
    counted = (
        rows.select(ORDER_COLUMN, F.lit(1).alias("sent"), F.col("ext_id").isNull().cast("int").alias("inserted"))
        .unionByName(stored.select(ORDER_COLUMN, F.lit(0).alias("sent"), F.lit(1).alias("inserted")))
    )
    return counted.groupBy(F.col(f"{ORDER_COLUMN}.transcript_id").alias("transcript_id")).agg(
        F.sum("sent").alias("sent"), F.sum("inserted").alias("inserted")
    )


def as_events(df: DataFrame) -> DataFrame:
    """Only the event columns, in table order."""
    return df.select(*EVENT_COLUMNS)


VIOLATION_CHECKS = (
    ("source", lambda: ~F.coalesce(F.col("source").isin(*SOURCES), F.lit(False))),
    ("event", lambda: ~F.coalesce(F.col("event").isin(*EVENT_KINDS), F.lit(False))),
    ("session_id", lambda: F.coalesce(F.col("session_id"), F.lit("")) == ""),
    ("user", lambda: F.coalesce(F.col("user"), F.lit("")) == ""),
    ("tokens_in", lambda: F.coalesce(F.col("tokens_in") < 0, F.lit(False))),
    ("tokens_out", lambda: F.coalesce(F.col("tokens_out") < 0, F.lit(False))),
    ("cache_read", lambda: F.coalesce(F.col("cache_read") < 0, F.lit(False))),
    ("cache_write", lambda: F.coalesce(F.col("cache_write") < 0, F.lit(False))),
    ("cost_usd", lambda: F.coalesce(F.col("cost_usd") < 0, F.lit(False))),
    ("meta", lambda: ~F.coalesce(
        F.startswith(F.schema_of_variant(parse_json_text("meta")), F.lit("OBJECT")), F.lit(False)
    )),
)


def violations(ev: DataFrame) -> Column:
    """The schema rules a stored event row breaks, in a fixed order."""
    found = F.array(*[F.when(check(), F.lit(name)) for name, check in VIOLATION_CHECKS])
    return F.filter(found, lambda v: v.isNotNull())


def validate_events(ev: DataFrame) -> DataFrame:
    """Every row with at least one violation: `event_id, violations`."""
    return ev.select("event_id", violations(ev).alias("violations")).where(F.size("violations") > 0)


def tagged_valid(ev: DataFrame) -> DataFrame:
    """Every row with its `violations`, and the `part` it belongs to: 'clean' or 'quarantine'."""
    tagged = ev.withColumn("violations", violations(ev))
    return tagged.withColumn("part", F.when(F.size("violations") == 0, "clean").otherwise("quarantine"))


def violation_counts(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows per violation reason: `reason, rows`."""
    return quarantined.select(F.explode("violations").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows")
    )


def ingest_report(batch: DataFrame, written: DataFrame) -> DataFrame:
    """Per (source, event) of the batch: rows offered (`sent`) and rows newly written (`inserted`)."""
    sent = batch.groupBy("source", "event").agg(F.count(F.lit(1)).alias("sent"))
    inserted = written.groupBy("source", "event").agg(F.count(F.lit(1)).alias("inserted"))
    return sent.join(inserted, ["source", "event"], "left").select(
        "source", "event", "sent", F.coalesce(F.col("inserted"), F.lit(0)).cast("long").alias("inserted")
    )
