"""Streams equal their batch computation, resume after a stop, and treat late rows by mode."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oracle import assert_same
from privlytics.operators import vault as V
from privlytics.plans import stream_reports as SR
from privlytics.plans.common import EXAMPLE_KEY
from privlytics.operators.events import visit_summary
from privlytics.schemas import BROKER_MESSAGES, LONG_PARTITION_MESSAGES
from privlytics.session import fresh_path
from privlytics.streaming import jobs as S
from privlytics.streaming.decode import decoded_events, object_events
from privlytics.streaming.source import RecordedTopic


def multiset(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def messages_batch(spark, folder):
    return spark.read.schema(BROKER_MESSAGES).parquet(f"{folder}/event_messages.parquet")


def split_topic(spark, folder, parts):
    """Copy the recorded topic into ``parts`` files, in offset order, in a new folder."""
    out = fresh_path(spark, "topic-parts")
    order = Window.orderBy("broker_time", "kafka_partition", "kafka_offset")
    msgs = messages_batch(spark, folder).withColumn("_part", F.ntile(parts).over(order))
    for i in range(1, parts + 1):
        msgs.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{out}/part{i:02d}")
    return out


def stage(spark, parts_dir, target, names):
    """Make the given part files visible to a stream reading ``target``."""
    for name in names:
        spark.read.parquet(f"{parts_dir}/{name}").coalesce(1).write.mode("append").parquet(target)


def test_decode_stream_equals_batch(spark, odd):
    streamed = SR.stream_decode_events(spark, odd)
    batch = decoded_events(messages_batch(spark, odd))
    assert streamed.count() == messages_batch(spark, odd).count()
    assert multiset(streamed, batch.columns) == multiset(batch)


def test_decode_rules_on_made_up_messages(spark):
    # Made-up message values: valid, wrong member type, cut off, not objects.
    values = [json.dumps({"event_id": "e1", "user_id": "u1", "quantity": 2, "price": 1.5,
                          "timestamp": "2024-03-01T00:00:00"}),
              json.dumps({"event_id": "e2", "quantity": "2"}), '{"event_id": "e3", "qu', "", "null", "[]",
              "plain text", "{}"]
    rows = [(0, i, "user-events", dt.datetime(2024, 3, 1), None, v.encode()) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, BROKER_MESSAGES)
    got = decoded_events(df).orderBy("kafka_offset").collect()
    assert [r.event_id for r in got] == ["e1", "e2", None, None, None, None, None, None]
    assert (got[0].quantity, got[0].price, got[0].event_time) == (2, 1.5, dt.datetime(2024, 3, 1))
    assert (got[1].event_id, got[1].quantity) == ("e2", None)
    assert [r.kafka_offset for r in object_events(df).collect()] == [0, 1, 7]


def test_feed_and_anonymized_stream_equal_batch(spark, odd):
    feed = SR.stream_event_feed(spark, odd)
    want = S.event_feed(object_events(messages_batch(spark, odd)), EXAMPLE_KEY)
    assert multiset(feed, want.columns) == multiset(want)
    zone = SR.stream_anonymize_events_job(spark, odd)
    want = S.anonymized_stream_events(object_events(messages_batch(spark, odd)), EXAMPLE_KEY).drop("event_date")
    assert multiset(zone, want.columns) == multiset(want)
    raw_ids = {r.user_id for r in decoded_events(messages_batch(spark, odd)).select("user_id").collect() if r.user_id}
    assert not raw_ids & {r.user_token for r in zone.select("user_token").collect()}


def test_window_counts_resume_after_stop(spark, odd):
    parts = split_topic(spark, odd, 4)
    live = fresh_path(spark, "live-topic")
    sink, checkpoint = fresh_path(spark, "wc"), fresh_path(spark, "wc-checkpoint")
    source = RecordedTopic(folder=live, max_files_per_trigger=1)
    stage(spark, parts, live, ["part01", "part02"])
    SR.stream_window_counts(spark, odd, source=source, sink=sink, checkpoint=checkpoint)
    stage(spark, parts, live, ["part03", "part04"])
    streamed = SR.stream_window_counts(spark, odd, source=source, sink=sink, checkpoint=checkpoint)
    batch = S.window_counts(decoded_events(messages_batch(spark, odd)))
    assert multiset(streamed, batch.columns) == multiset(batch)


def test_feed_resumes_without_loss_or_repeats(spark, odd):
    parts = split_topic(spark, odd, 3)
    live = fresh_path(spark, "live-topic")
    sink, checkpoint = fresh_path(spark, "feed"), fresh_path(spark, "feed-checkpoint")
    source = RecordedTopic(folder=live, max_files_per_trigger=1)
    stage(spark, parts, live, ["part01"])
    SR.stream_event_feed(spark, odd, source=source, sink=sink, checkpoint=checkpoint)
    stage(spark, parts, live, ["part02", "part03"])
    SR.stream_event_feed(spark, odd, source=source, sink=sink, checkpoint=checkpoint)
    streamed = SR.stream_event_feed(spark, odd, source=source, sink=sink, checkpoint=checkpoint)
    want = S.event_feed(object_events(messages_batch(spark, odd)), EXAMPLE_KEY)
    assert multiset(streamed, want.columns) == multiset(want)


def test_approximate_window_counts_are_close(spark, sf001):
    approx = {(r.window_start, r.event_type, r.device_type): r for r in SR.stream_window_counts_approx(spark, sf001)
              .collect()}
    exact = {(r.window_start, r.event_type, r.device_type): r for r in
             S.window_counts(decoded_events(messages_batch(spark, sf001))).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        assert approx[k].event_count == e.event_count
        assert abs(approx[k].approx_unique_users - e.unique_users) <= max(2, 0.05 * e.unique_users)


def _late_row_files(spark):
    """Four made-up message files; the last holds a row 5.5 minutes late."""
    base = dt.datetime(2024, 1, 1)
    batches = [[("00:00:05", "a"), ("00:00:06", "a"), ("00:00:07", None)], [("00:05:00", "b")],
               [("00:06:00", "b")], [("00:00:30", "c")]]
    folder = fresh_path(spark, "late-topic")
    offset = 0
    files = []
    for i, batch in enumerate(batches):
        rows = []
        for t, user in batch:
            value = {"event_id": f"e{offset}", "event_type": "click", "device_type": "mobile",
                     "timestamp": f"2024-01-01T{t}"}
            if user:
                value["user_id"] = user
            rows.append((0, offset, "user-events", base + dt.timedelta(minutes=10 * i), None,
                         json.dumps(value).encode()))
            offset += 1
        path = f"{folder}/batch{i}"
        spark.createDataFrame(rows, BROKER_MESSAGES).coalesce(1).write.parquet(path)
        files.append(path)
    return files


@pytest.mark.parametrize("mode,want", [
    ("update", {("00:00", 3, 1), ("00:05", 1, 1), ("00:06", 1, 1)}),
    ("append", {("00:00", 3, 1)}),
])
def test_watermark_drops_late_rows(spark, mode, want):
    files = _late_row_files(spark)
    live = fresh_path(spark, "late-live")
    sink, checkpoint = fresh_path(spark, "late-sink"), fresh_path(spark, "late-checkpoint")
    source = RecordedTopic(folder=live)
    for path in files:
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(live)
        out = SR.stream_watermarked_counts(spark, "unused", mode=mode, source=source, sink=sink,
                                           checkpoint=checkpoint)
    got = {(r.window_start.strftime("%H:%M"), r.event_count, r.unique_users) for r in out.collect()}
    assert got == want


def test_complete_counts_keep_late_rows(spark):
    files = _late_row_files(spark)
    live = fresh_path(spark, "late-live")
    for path in files:
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(live)
    out = SR.stream_window_counts(spark, "unused", source=RecordedTopic(folder=live))
    got = {(r.window_start.strftime("%H:%M"), r.event_count, r.unique_users) for r in out.collect()}
    assert got == {("00:00", 4, 2), ("00:05", 1, 1), ("00:06", 1, 1)}


def test_stream_vault_tokens_survive_restart(spark, odd):
    parts = split_topic(spark, odd, 2)
    live = fresh_path(spark, "vault-topic")
    vault = fresh_path(spark, "stream-vault")
    V.init_vault(spark, vault, spark.read.parquet(f"{odd}/token_vault.parquet"))
    sink, checkpoint = fresh_path(spark, "vt"), fresh_path(spark, "vt-checkpoint")
    source = RecordedTopic(folder=live)
    stage(spark, parts, live, ["part01"])
    SR.stream_vault_tokenize(spark, odd, vault, source=source, sink=sink, checkpoint=checkpoint)
    stage(spark, parts, live, ["part02"])
    out = SR.stream_vault_tokenize(spark, odd, vault, source=source, sink=sink, checkpoint=checkpoint)
    decoded = object_events(messages_batch(spark, odd)).select("kafka_partition", "kafka_offset", "user_id")
    joined = decoded.join(out, ["kafka_partition", "kafka_offset"]).collect()
    assert len(joined) == decoded.count() == out.count()
    by_value: dict[str, set] = {}
    for r in joined:
        if r.user_id in (None, ""):
            assert r.user_token is None
        else:
            by_value.setdefault(r.user_id, set()).add(r.user_token)
    assert all(len(t) == 1 for t in by_value.values())
    entries = V.read_vault(spark, vault).filter("field = 'user_id'").collect()
    assert len({e.original_value for e in entries}) == len(entries) == len({e.token for e in entries})
    assert set(by_value) <= {e.original_value for e in entries}


def session_topic(spark, folder, parts):
    """The session topic in ``parts`` files: every message goes to a random one, so most visits are cut up and messages come late."""
    out = fresh_path(spark, "session-parts")
    msgs = spark.read.parquet(f"{folder}/session_messages.parquet").withColumn("_part", F.pmod(F.xxhash64("kafka_partition", "kafka_offset"), F.lit(parts)))
    for i in range(parts):
        msgs.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{out}/part{i}")
    return out


def test_visits_merge_across_batches_stops_and_replays(spark, odd, monkeypatch):
    parts, live = session_topic(spark, odd, 5), fresh_path(spark, "session-topic")
    root, checkpoint = fresh_path(spark, "visits"), fresh_path(spark, "visits-checkpoint")
    source = RecordedTopic(folder=live, max_files_per_trigger=1, schema=LONG_PARTITION_MESSAGES)
    merger = S.visit_merger
    monkeypatch.setattr(S, "visit_merger", lambda *a: merger(*a, most_parts=3))
    stage(spark, parts, live, ["part0", "part1", "part2"])
    SR.stream_session_summary(spark, odd, source=source, root=root, checkpoint=checkpoint)

    def stopping_merger(held, stream, gap):
        """Stops after the batch was stored and before the stream notes it, so the batch is replayed."""
        def handle(batch, batch_id):
            merger(held, stream, gap)(batch, batch_id)
            raise RuntimeError("stopped")
        return handle

    stage(spark, parts, live, ["part3", "part4"])
    with monkeypatch.context() as m:
        m.setattr(S, "visit_merger", stopping_merger)
        with pytest.raises(Exception, match="stopped"):
            SR.stream_session_summary(spark, odd, source=source, root=root, checkpoint=checkpoint)
    out = SR.stream_session_summary(spark, odd, source=source, root=root, checkpoint=checkpoint)
    batch = visit_summary(S.event_feed(object_events(spark.read.parquet(f"{odd}/session_messages.parquet")), EXAMPLE_KEY))
    assert out.count() > 100 and multiset(out, batch.columns) == multiset(batch)


def test_snapshots_are_complete_and_replaced_whole(spark, odd):
    parts, live = split_topic(spark, odd, 4), fresh_path(spark, "snapshot-topic")
    root, checkpoint = fresh_path(spark, "snapshots"), fresh_path(spark, "snapshots-checkpoint")
    source = RecordedTopic(folder=live, max_files_per_trigger=1)

    def counts(folders):
        rows = [r for p in folders for r in decoded_events(spark.read.parquet(f"{parts}/{p}")).collect() if r.event_time is not None]
        found = {}
        for r in rows:
            n = found.setdefault((r.event_time.replace(second=0, microsecond=0), r.event_type, r.device_type), [0, set(), 0])
            n[0] += 1
            n[1] |= {r.user_id} - {None}
            n[2] += r.broker_time - r.event_time > dt.timedelta(seconds=10)
        return Counter((*k, n, len(users), late) for k, (n, users, late) in found.items())

    columns = ["window_start", "event_type", "device_type", "event_count", "unique_users", "late_events"]
    stage(spark, parts, live, ["part01", "part02"])
    first = SR.stream_window_snapshot_job(spark, odd, source=source, root=root, checkpoint=checkpoint)
    opened = multiset(first, columns)
    assert opened == counts(["part01", "part02"])
    stage(spark, parts, live, ["part03", "part04"])
    second = SR.stream_window_snapshot_job(spark, odd, source=source, root=root, checkpoint=checkpoint)
    assert multiset(second, columns) == counts(["part01", "part02", "part03", "part04"])
    assert multiset(first, columns) == opened  # a reader keeps the snapshot it has opened


def test_raw_zone_stores_each_event_once_over_batches_and_stops(spark, odd):
    parts = split_topic(spark, odd, 4)
    folder, root, checkpoint = (fresh_path(spark, n) for n in ("topic", "raw", "raw-checkpoint"))
    topic = RecordedTopic(folder, max_files_per_trigger=1)
    for names in (["part01", "part02"], ["part03", "part04"]):
        stage(spark, parts, folder, names)
        got = SR.stream_raw_events_job(spark, odd, source=topic, root=root, checkpoint=checkpoint)
    assert multiset(got) == multiset(SR.stream_raw_events_job(spark, odd))
    assert_same(got, SR.STREAM_RAW_EVENTS_JOB_SQL, odd)
    read, stored, repeated, aside = spark.read.parquet(f"{root}/message_counts").groupBy().sum(
        "messages_read", "stored", "repeated", "set_aside").first()
    assert read == messages_batch(spark, odd).count() == stored + repeated + aside
    assert (stored, aside) == (got.count(), spark.read.parquet(f"{root}/dead_letters").count())


def test_raw_zone_repeats_a_batch_without_change_and_names_faults(spark):
    # Made-up messages: one event delivered three times, one that differs by a space, and a fault of each kind.
    event = {"event_id": "e", "user_id": "u", "event_type": "click", "timestamp": "2024-03-01T00:00:00", "price": 1.005}
    text = json.dumps(event)
    values = [text, text, text + " ", "[1]", "", *[json.dumps({k: v for k, v in event.items() if k != gone})
                                                  for gone in ("event_id", "user_id", "event_type", "timestamp")]]
    rows = [(0, i, "t", dt.datetime(2024, 3, 1), None, v.encode()) for i, v in enumerate(values)]
    batch = spark.createDataFrame(rows, BROKER_MESSAGES)
    root = fresh_path(spark, "raw")
    write = S.raw_zone_writer(f"{root}/events", f"{root}/aside", f"{root}/counts")
    for batch_id in (0, 1, 1):
        write(batch, batch_id)
    stored = spark.read.parquet(f"{root}/events").collect()
    assert len(stored) == 2 and {str(r["price"]) for r in stored} == {"1.01"}
    aside = spark.read.parquet(f"{root}/aside").where("batch_id = 1").orderBy("kafka_offset").collect()
    assert [r["reason"] for r in aside] == ["not_an_object", "not_an_object", "missing_event_id", "missing_user_id",
                                            "missing_event_type", "bad_timestamp"]
    counts = spark.read.parquet(f"{root}/counts").orderBy("batch_id").collect()
    assert [tuple(r)[:4] for r in counts] == [(9, 2, 1, 6), (9, 0, 3, 6)]


@pytest.fixture(scope="module")
def in_parts(spark, odd):
    """The message tables, each stored as a folder of part files."""
    folder = fresh_path(spark, "tables-in-parts")
    for name in ("event_messages", "session_messages", "token_vault"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


# Each stream with the columns that do not depend on newly minted tokens.
STREAMS = {
    "stream_anonymize_events_job": None,
    "stream_event_feed": None,
    "stream_decode_events": None,
    "stream_product_metrics": None,
    "stream_raw_events_job": None,
    "stream_session_summary": None,
    "stream_vault_tokenize": ["kafka_partition", "kafka_offset"],
    "stream_watermarked_counts": None,
    "stream_window_counts": None,
    "stream_window_counts_approx": None,
    "stream_window_snapshot_job": None,
}


@pytest.mark.parametrize("name", STREAMS)
def test_topic_stored_as_a_folder_of_parts(spark, odd, in_parts, name):
    stream, columns = getattr(SR, name), STREAMS[name]
    got = multiset(stream(spark, in_parts), columns)
    assert got and got == multiset(stream(spark, odd), columns)
