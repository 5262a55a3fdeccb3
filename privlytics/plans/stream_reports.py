"""Streaming reports over the recorded event topic of a table folder.

Each function consumes ``event_messages`` as a stream from the earliest
offset until everything available is processed (``availableNow``), with its
sink and checkpoint in fresh folders of the work folder, and returns the
sink's final content as a DataFrame.  Passing the same ``sink`` and
``checkpoint`` again resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from privlytics.operators.events import visit_report
from privlytics.plans import duckdb_sql as q
from privlytics.plans.common import EXAMPLE_KEY, tables
from privlytics.schemas import LONG_PARTITION_MESSAGES
from privlytics.session import fresh_path, prepare_session
from privlytics.sources.versions import VersionedTables
from privlytics.streaming import jobs as S
from privlytics.streaming.decode import decoded_events, object_events
from privlytics.streaming.source import RecordedTopic, message_stream, recorded_table
from privlytics.operators import vault as V

K = EXAMPLE_KEY


def _source(spark: SparkSession, data_dir: str, source: RecordedTopic | None) -> DataFrame:
    prepare_session(spark)
    return message_stream(spark, source or recorded_table(spark, data_dir))


def _paths(spark: SparkSession, label: str, sink: str | None, checkpoint: str | None) -> tuple[str, str]:
    return sink or fresh_path(spark, label), checkpoint or fresh_path(spark, f"{label}-checkpoint")


def stream_decode_events(spark: SparkSession, data_dir: str, source: RecordedTopic | None = None,
                         sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Every message decoded into typed event columns; unreadable ones as empty rows."""
    sink, checkpoint = _paths(spark, "decoded_events", sink, checkpoint)
    S.run_append(decoded_events(_source(spark, data_dir, source)), sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)


def stream_event_feed(spark: SparkSession, data_dir: str, key: str | bytes = K, source: RecordedTopic | None = None,
                      sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Append-only feed of decoded events with pseudonymized user ids."""
    sink, checkpoint = _paths(spark, "event_feed", sink, checkpoint)
    feed = S.event_feed(object_events(_source(spark, data_dir, source)), key)
    S.run_append(feed, sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)


def stream_anonymize_events_job(spark: SparkSession, data_dir: str, key: str | bytes = K,
                                source: RecordedTopic | None = None, sink: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Decoded, anonymized events appended to the anonymized zone, partitioned by event date."""
    sink, checkpoint = _paths(spark, "anonymized_stream_events", sink, checkpoint)
    rows = S.anonymized_stream_events(object_events(_source(spark, data_dir, source)), key)
    S.run_append(rows, sink, checkpoint, partition_by=["event_date"]).awaitTermination()
    return spark.read.parquet(sink).drop("event_date")


WINDOW_KEYS = ["window_start", "event_type", "device_type"]
USER_WINDOW_KEYS = WINDOW_KEYS + ["user_id"]


def _updates(spark: SparkSession, rows: DataFrame, keys: list[str], sink: str, checkpoint: str) -> DataFrame:
    """Run a stateful aggregation in update mode, each micro-batch writing the rows
    it changed to its own folder, and return the last version of every key."""
    S.run_batches(rows, S.batch_folders(sink), checkpoint, mode="update").awaitTermination()
    return S.latest_per_key(spark.read.parquet(sink), keys).select(*rows.columns)


def stream_window_counts(spark: SparkSession, data_dir: str, source: RecordedTopic | None = None,
                         sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """One-minute window counts with exact distinct users; no row is dropped for lateness.

    The stream keeps per-user counts per window (no watermark, so nothing is
    late); the final counts aggregate the latest per-user rows.
    """
    sink, checkpoint = _paths(spark, "window_counts", sink, checkpoint)
    rows = S.window_user_counts(decoded_events(_source(spark, data_dir, source)))
    return S.counts_from_user_rows(_updates(spark, rows, USER_WINDOW_KEYS, sink, checkpoint))


def stream_window_counts_approx(spark: SparkSession, data_dir: str, source: RecordedTopic | None = None,
                                sink: str | None = None, checkpoint: str | None = None,
                                rsd: float = 0.01) -> DataFrame:
    """As :func:`stream_window_counts` with a fixed-size distinct-user sketch per window."""
    sink, checkpoint = _paths(spark, "window_counts_approx", sink, checkpoint)
    counts = S.window_counts_approx(decoded_events(_source(spark, data_dir, source)), rsd=rsd)
    return _updates(spark, counts, WINDOW_KEYS, sink, checkpoint)


def stream_watermarked_counts(spark: SparkSession, data_dir: str, mode: str = "update", delay: str = "10 seconds",
                              source: RecordedTopic | None = None, sink: str | None = None,
                              checkpoint: str | None = None) -> DataFrame:
    """Window counts under a watermark, in ``update`` or ``append`` mode; late rows are dropped.

    Update mode emits a window's per-user rows whenever they change (the final
    version counts); append mode emits them once, after the watermark passes
    the window's end, and evicts their state.
    """
    sink, checkpoint = _paths(spark, f"watermarked_counts_{mode}", sink, checkpoint)
    rows = S.watermarked_user_counts(decoded_events(_source(spark, data_dir, source)), delay)
    if mode == "append":
        S.run_append(rows, sink, checkpoint).awaitTermination()
        return S.counts_from_user_rows(spark.read.parquet(sink))
    if mode != "update":
        raise ValueError("mode is 'update' or 'append'")
    return S.counts_from_user_rows(_updates(spark, rows, USER_WINDOW_KEYS, sink, checkpoint))


def stream_vault_tokenize(spark: SparkSession, data_dir: str, vault_path: str | None = None,
                          source: RecordedTopic | None = None, sink: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """User ids of the stream tokenized through the vault batch by batch.

    Without ``vault_path`` the stored ``token_vault`` table is copied into a
    fresh vault in the work folder first.
    """
    sink, checkpoint = _paths(spark, "vault_tokens", sink, checkpoint)
    if vault_path is None:
        (stored,) = tables(spark, data_dir, "token_vault")
        vault_path = fresh_path(spark, "token-vault")
        V.init_vault(spark, vault_path, stored)
    handler = S.vault_tokenizer(spark, vault_path, sink)
    S.run_batches(_source(spark, data_dir, source), handler, checkpoint).awaitTermination()
    return spark.read.parquet(sink).drop("batch_id")


DECODED_SQL = q.decoded_messages()

STREAM_DECODE_EVENTS_SQL = f"""SELECT kafka_partition, kafka_offset, broker_time, event_id, user_id, event_type,
 timestamp, page_url, device_type, browser, ip_address, search_query, product_id, quantity, price, video_id,
 duration_seconds, event_time FROM ({DECODED_SQL})"""

STREAM_EVENT_FEED_SQL = f"""SELECT kafka_partition, kafka_offset, event_id, {q.pseudonym('user_id', K)} AS user_token,
 event_type, device_type, event_time FROM ({DECODED_SQL}) WHERE is_object"""

STREAM_ANONYMIZE_EVENTS_JOB_SQL = f"""SELECT kafka_partition, kafka_offset, event_id,
 {q.pseudonym('user_id', K)} AS user_token, event_type, event_time, page_url, device_type, browser,
 {q.mask_ip('ip_address')} AS ip_subnet, search_query, product_id, quantity,
 CAST(round(CAST(price AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS price, video_id, duration_seconds
FROM ({DECODED_SQL}) WHERE is_object"""

STREAM_WINDOW_COUNTS_SQL = f"""SELECT date_trunc('minute', event_time) AS window_start,
 date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end, event_type, device_type,
 count(*) AS event_count, count(DISTINCT user_id) AS unique_users
FROM ({DECODED_SQL}) WHERE event_time IS NOT NULL GROUP BY ALL"""


def stream_product_metrics(spark: SparkSession, data_dir: str, source: RecordedTopic | None = None,
                           sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Product views, cart additions and purchases per one-minute window from the event topic."""
    sink, checkpoint = _paths(spark, "product_windows", sink, checkpoint)
    rows = S.window_product_counts(decoded_events(_source(spark, data_dir, source)))
    return _updates(spark, rows, ["window_start", "product_id"], sink, checkpoint)


STREAM_PRODUCT_METRICS_SQL = f"""SELECT date_trunc('minute', event_time) AS window_start,
 date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end, product_id,
 count(*) FILTER (WHERE event_type = 'page_view') AS views,
 count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_additions,
 count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM ({DECODED_SQL}) WHERE event_time IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL"""


def stream_session_summary(spark: SparkSession, data_dir: str, key: str | bytes = K, gap_seconds: int = 300,
                           source: RecordedTopic | None = None, root: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Length and funnel steps of each user's visits from the session topic.

    The visits lie in a stored table at ``root``, into which each micro-batch merges those
    of its own users, so a late message still extends a visit or joins two, and reading
    them does not go through the events again.
    """
    root, checkpoint = _paths(spark, "visits", root, checkpoint)
    source = source or recorded_table(spark, data_dir, "session_messages", LONG_PARTITION_MESSAGES)
    feed = S.event_feed(object_events(_source(spark, data_dir, source)), key)
    held = VersionedTables(spark, root)
    S.run_batches(feed, S.visit_merger(held, checkpoint, gap_seconds), checkpoint).awaitTermination()
    return visit_report(S.current_visits(held.read(S.VISITS)))


STREAM_SESSION_SUMMARY_SQL = f"""WITH e AS (SELECT {q.pseudonym('user_id', K)} AS user_token, event_time, event_type
  FROM ({q.decoded_messages('session_messages')}) WHERE event_time IS NOT NULL AND user_id != ''),
m AS (SELECT *, coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 300000000, true) AS opens
  FROM e WINDOW w AS (PARTITION BY user_token ORDER BY event_time)),
v AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_token ORDER BY event_time) AS visit FROM m)
SELECT user_token, min(event_time) AS session_start, max(event_time) AS session_end,
 (epoch_us(max(event_time)) - epoch_us(min(event_time))) // 1000000 AS length_seconds, count(*) AS events,
 count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
 count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_additions,
 count(*) FILTER (WHERE event_type = 'purchase') AS purchases, count(*) FILTER (WHERE event_type = 'purchase') > 0 AS converted
FROM v GROUP BY user_token, visit"""



def stream_window_snapshot_job(spark: SparkSession, data_dir: str, source: RecordedTopic | None = None, root: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Traffic per minute, event type and device as one complete table that is replaced while the stream runs.

    Every micro-batch stores all windows so far, late messages included, and readers of the
    table at ``root`` switch to it at once.  ``late_events`` counts messages that reached
    the broker more than ten seconds after their event time.
    """
    root, checkpoint = _paths(spark, "window_snapshots", root, checkpoint)
    held = VersionedTables(spark, root)
    rows = S.window_snapshot_rows(decoded_events(_source(spark, data_dir, source)))
    S.run_batches(rows, S.snapshot_writer(held, "windows", S.snapshot_from_user_rows), checkpoint, mode="complete").awaitTermination()
    return held.read("windows")


STREAM_WINDOW_SNAPSHOT_JOB_SQL = f"""SELECT date_trunc('minute', event_time) AS window_start,
 date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end, event_type, device_type,
 count(*) AS event_count, count(DISTINCT user_id) AS unique_users,
 count(*) FILTER (WHERE epoch_us(broker_time) - epoch_us(event_time) > 10000000) AS late_events
FROM ({DECODED_SQL}) WHERE event_time IS NOT NULL GROUP BY ALL"""


def stream_raw_events_job(spark: SparkSession, data_dir: str, source: RecordedTopic | None = None, root: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """The event topic in the raw events zone, each event once however often it was delivered.

    Under ``root`` lie ``raw_events`` by event date, ``dead_letters`` with every unusable
    message and the reason, and ``message_counts``: per micro-batch the messages read,
    stored, repeated and set aside.
    """
    root, checkpoint = _paths(spark, "raw_stream", root, checkpoint)
    writer = S.raw_zone_writer(f"{root}/raw_events", f"{root}/dead_letters", f"{root}/message_counts")
    S.run_batches(_source(spark, data_dir, source), writer, checkpoint).awaitTermination()
    return spark.read.parquet(f"{root}/raw_events").select(*S.RAW_ZONE_COLUMNS)


ONE_DELIVERY_SQL = "(SELECT * FROM event_messages QUALIFY row_number() OVER (PARTITION BY value ORDER BY kafka_partition, kafka_offset) = 1)"

STREAM_RAW_EVENTS_JOB_SQL = f"""SELECT event_id, user_id, event_type, event_time, CAST(event_time AS DATE) AS event_date,
 page_url, device_type, browser, ip_address, search_query, product_id, quantity, {q.money('price')} AS price, video_id, duration_seconds
FROM ({q.decoded_messages(ONE_DELIVERY_SQL)})
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL"""
