"""Streaming jobs over decoded event messages.

Transforms are plain DataFrame functions, so a batch over the recorded topic
gives exactly what the stream gives.  Runners attach a sink and a checkpoint:
restarting a query with the same checkpoint resumes after the last committed
micro-batch, and every sink here is idempotent per batch (the file sink's
commit log, or overwriting the batch's own folder), so a replayed batch
neither loses nor repeats rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from privlytics.functions.crypto import new_minting_secret, pseudonym
from privlytics.functions.parse import to_money, utc_date
from privlytics.functions.text import mask_ip
from privlytics.operators import vault as V
from privlytics.operators.events import merge_visits, visits_of
from privlytics.sources.tables import write_table
from privlytics.sources.versions import VersionedTables
from privlytics.streaming.decode import decode_messages, object_events

WINDOW = "1 minute"


def event_feed(decoded: DataFrame, key: str | bytes) -> DataFrame:
    """Decoded events with the user id replaced by its keyed token."""
    return decoded.select("kafka_partition", "kafka_offset", "event_id",
                          pseudonym(F.col("user_id"), key).alias("user_token"), "event_type", "device_type",
                          "event_time")


def anonymized_stream_events(decoded: DataFrame, key: str | bytes) -> DataFrame:
    """Decoded events in anonymized form, with ``event_date`` for partitioning."""
    c = F.col
    return decoded.select(
        "kafka_partition", "kafka_offset", "event_id", pseudonym(c("user_id"), key).alias("user_token"),
        "event_type", "event_time", "page_url", "device_type", "browser", mask_ip(c("ip_address")).alias("ip_subnet"),
        "search_query", "product_id", "quantity",
        F.round(c("price").try_cast("decimal(38,10)"), 2).try_cast("decimal(10,2)").alias("price"),
        "video_id", "duration_seconds", utc_date(c("event_time")).alias("event_date"),
    )


def window_user_counts(decoded: DataFrame, size: str = WINDOW) -> DataFrame:
    """Events per event-time window, type, device and user id (NULL a user of its own).

    This is the stateful part of exact window counts: its state is one row per
    (window, type, device, user), spread over the state store's partitions, so
    a window with millions of users never becomes one large state row.
    """
    grouped = decoded.filter(F.col("event_time").isNotNull()).groupBy(
        F.window("event_time", size), "event_type", "device_type", "user_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    return grouped.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                          "event_type", "device_type", "user_id", "n")


def counts_from_user_rows(rows: DataFrame) -> DataFrame:
    """Window counts from per-user rows: events summed, distinct non-NULL users counted."""
    return rows.groupBy("window_start", "window_end", "event_type", "device_type").agg(
        F.sum("n").cast("bigint").alias("event_count"),
        F.count("user_id").cast("bigint").alias("unique_users"),
    )


def window_counts(decoded: DataFrame, size: str = WINDOW) -> DataFrame:
    """Events and exact distinct users per event-time window, type and device (batch form)."""
    return counts_from_user_rows(window_user_counts(decoded, size))


def window_counts_approx(decoded: DataFrame, size: str = WINDOW, rsd: float = 0.01) -> DataFrame:
    """Window counts with a HyperLogLog++ distinct-user estimate: state is one
    fixed-size sketch per (window, type, device)."""
    grouped = decoded.filter(F.col("event_time").isNotNull()).groupBy(
        F.window("event_time", size), "event_type", "device_type"
    ).agg(F.count(F.lit(1)).alias("event_count"),
          F.approx_count_distinct("user_id", rsd).alias("approx_unique_users"))
    return grouped.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                          "event_type", "device_type", "event_count", "approx_unique_users")


def watermarked_user_counts(decoded: DataFrame, delay: str = "10 seconds", size: str = WINDOW) -> DataFrame:
    """:func:`window_user_counts` under an event-time watermark: rows later than
    ``delay`` behind the newest event time are dropped and state is evicted."""
    return window_user_counts(decoded.withWatermark("event_time", delay), size)


# --- runners ----------------------------------------------------------------------------


def run_append(df: DataFrame, sink: str, checkpoint: str, partition_by: list[str] | None = None,
               available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet file sink (exactly-once through its commit log)."""
    writer = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_batches(df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append",
                available_now: bool = True) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for every micro-batch."""
    writer = df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def batch_folders(sink: str) -> Callable[[DataFrame, int], None]:
    """Update-mode sink: each batch's rows go to their own ``batch_id=`` folder,
    overwritten if the batch is replayed."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return handle


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The last emitted row of every key from update-mode batch folders."""
    cols = [c for c in updates.columns if c not in keys and c != "batch_id"]
    best = updates.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def vault_tokenizer(spark: SparkSession, vault_path: str, sink: str, field: str = "user_id",
                    secret: bytes | None = None) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: store tokens of new user ids in the vault, then emit tokens.

    New vault rows are appended (under the vault's writer lock) before the
    batch's output is written, so a restart or replay finds them and mints no
    second token for a value.
    """
    secret = secret or new_minting_secret()

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = object_events(batch).select("kafka_partition", "kafka_offset", "user_id").persist()
        try:
            tokens, _ = V.resolve_tokens(spark, V.distinct_values(events, {"user_id": field}), vault_path, secret)
            out = V.lookup_tokens(events, {"user_id": field}, tokens)
            out.select("kafka_partition", "kafka_offset", F.col("user_id_token").alias("user_token")).write.mode(
                "overwrite").parquet(f"{sink}/batch_id={batch_id}")
        finally:
            events.unpersist()

    return handle


def window_product_counts(decoded: DataFrame, size: str = WINDOW) -> DataFrame:
    """Views, cart additions and purchases per event-time window and product.

    Messages without a product or a parseable time are left out; state is one
    row per (window, product).
    """
    kind = F.col("event_type")
    grouped = decoded.filter(F.col("event_time").isNotNull() & F.col("product_id").isNotNull()).groupBy(
        F.window("event_time", size), "product_id"
    ).agg(
        F.count_if(kind == "page_view").alias("views"),
        F.count_if(kind == "add_to_cart").alias("cart_additions"),
        F.count_if(kind == "purchase").alias("purchases"),
    )
    return grouped.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                          "product_id", "views", "cart_additions", "purchases")


def window_snapshot_rows(decoded: DataFrame, late_after: str = "10 seconds", size: str = WINDOW) -> DataFrame:
    """:func:`window_user_counts` with ``late``, the events that reached the broker more than ``late_after`` after their time."""
    grouped = decoded.filter(F.col("event_time").isNotNull()).groupBy(
        F.window("event_time", size), "event_type", "device_type", "user_id"
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("broker_time") > F.col("event_time") + F.expr(f"INTERVAL {late_after}")).alias("late"))
    return grouped.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                          "event_type", "device_type", "user_id", "n", "late")


def snapshot_from_user_rows(rows: DataFrame) -> DataFrame:
    """Events, distinct non-NULL users and late events of every window, type and device."""
    return rows.groupBy("window_start", "window_end", "event_type", "device_type").agg(
        F.sum("n").cast("bigint").alias("event_count"), F.count("user_id").cast("bigint").alias("unique_users"),
        F.sum("late").cast("bigint").alias("late_events"))


def snapshot_writer(held: VersionedTables, name: str, report: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Complete-mode sink: each micro-batch replaces table ``name`` by ``report`` of all rows so far.

    Readers see the snapshot before or the one after.  A replayed batch gives the same
    snapshot again.  Older snapshots of this run are deleted, except the last two.
    """
    def handle(rows: DataFrame, batch_id: int) -> None:
        folder = held.stage(name, f"batch-{batch_id}-{uuid.uuid4().hex}", report(rows))
        held.commit(held.latest(), replace={name: folder})
        held.drop_replaced(name)
    return handle


VISITS = "visits"


def current_visits(rows: DataFrame) -> DataFrame:
    """The visits that count in a stored visit table: of each user, those of the newest step."""
    newest = F.max("step").over(Window.partitionBy("user_token"))
    return rows.withColumn("_newest", newest).where("step = _newest").drop("step", "_newest")


def visit_merger(held: VersionedTables, stream: str, gap_seconds: int = 300, most_parts: int = 20) -> Callable[[DataFrame, int], None]:
    """Per micro-batch of a feed: merge its visits with the stored ones of the same users.

    Only these users' visits are written again, under the number of the batch's step, which
    tells readers to skip their older ones.  A late event so extends a visit or joins two.
    A batch that is replayed after a stop is skipped if it was stored.  After
    ``most_parts`` batches the table is written as a whole.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        base = held.latest()
        if base.steps.get(stream, -1) >= batch_id:
            return
        new = visits_of(batch, gap_seconds).persist()
        try:
            step = F.lit(base.number + 1).alias("step")
            parts = base.tables.get(VISITS, ())
            if not parts:
                folder = held.stage(VISITS, uuid.uuid4().hex, new.select("*", step))
            else:
                stored, users = current_visits(held.read(VISITS, base)), new.select("user_token").distinct()
                merged = merge_visits(stored.join(users, "user_token", "left_semi").unionByName(new), gap_seconds)
                if len(parts) >= most_parts:
                    merged = merged.unionByName(stored.join(users, "user_token", "left_anti"))
                folder = held.stage(VISITS, uuid.uuid4().hex, merged.select("*", step))
            whole = not parts or len(parts) >= most_parts
            held.commit(base, **{"replace" if whole else "append": {VISITS: folder}}, read=[VISITS], step=(stream, batch_id))
        finally:
            new.unpersist()
    return handle


RAW_ZONE_COLUMNS = ["event_id", "user_id", "event_type", "event_time", "event_date", "page_url", "device_type", "browser",
                    "ip_address", "search_query", "product_id", "quantity", "price", "video_id", "duration_seconds"]


def message_fault() -> Column:
    """Name of the first failed check of a decoded message, or NULL for a usable one."""
    return (F.when(~F.col("is_object"), "not_an_object")
            .when(F.col("event_id").isNull(), "missing_event_id")
            .when(F.col("user_id").isNull(), "missing_user_id")
            .when(F.col("event_type").isNull(), "missing_event_type")
            .when(F.col("event_time").isNull(), "bad_timestamp"))


def raw_zone_writer(zone: str, dead_letters: str, counts: str) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: store every usable message whose value is new, and set the others aside.

    Messages of equal value are deliveries of one event.  They have one event date, so a
    batch is compared only with the stored events of its own dates, by the digest of the
    value.  Each batch writes to ``batch_id=`` folders of its own and looks only at those
    of earlier batches, so a batch that is replayed after a stop gives the same rows again.
    ``counts`` gets a row per batch: messages read, stored, repeated and set aside.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"batch_id={batch_id}"
        decoded = decode_messages(batch, keep=("value",)).withColumns({
            "reason": message_fault(), "event_date": utc_date(F.col("event_time")), "price": to_money(F.col("price")),
            "value_sha256": F.unhex(F.sha2("value", 256))}).persist()
        try:
            same = ["event_date", "value_sha256"]
            usable = decoded.where("reason IS NULL").select(*RAW_ZONE_COLUMNS, "value_sha256")
            new = usable.dropDuplicates(same)
            if batch_id:
                days = [r["event_date"] for r in usable.select("event_date").distinct().collect()]  # calendar days
                stored = spark.read.schema(usable.schema.add("batch_id", "long")).parquet(zone)
                earlier = stored.where((F.col("batch_id") < batch_id) & F.col("event_date").isin(days))
                new = new.join(earlier.select(*same), same, "left_anti")
            write_table(new, f"{zone}/{own}", partition_by=["event_date"])
            aside = decoded.where("reason IS NOT NULL").select("kafka_partition", "kafka_offset", "value", "reason")
            write_table(aside, f"{dead_letters}/{own}")
            stored_now = spark.read.schema(usable.schema).parquet(f"{zone}/{own}").count()
            n = decoded.agg(F.count(F.lit(1)).alias("read"), F.count("reason").alias("set_aside")).first()
            write_table(spark.createDataFrame([(n["read"], stored_now, n["read"] - n["set_aside"] - stored_now, n["set_aside"])],
                                              "messages_read long, stored long, repeated long, set_aside long"), f"{counts}/{own}")
        finally:
            decoded.unpersist()
    return handle
