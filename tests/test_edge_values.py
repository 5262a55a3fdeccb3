"""Values at the edges of the rules: line breaks, rare IPv6 forms, huge numbers, dead locks.  All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from privlytics.functions import pii_rules as R
from privlytics.functions.parse import parse_iso_timestamp
from privlytics.operators import vault as V
from privlytics.operators.events import visit_summary
from privlytics.operators.anonymize import anonymize_by_type
from privlytics.operators.contracts import INET, UUID
from privlytics.operators.events import product_metrics
from privlytics.session import fresh_path
from privlytics.streaming.decode import decoded_events


def matches(spark, values, test):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(test(F.col("v"))).collect()]


def test_a_line_break_ends_no_value(spark):
    times = ["2024-03-01T10:00:00", "2024-03-01T10:00:00\n", "2024-03-01T10:00:00Z\u2028"]
    assert [t is not None for t in matches(spark, times, parse_iso_timestamp)] == [True, False, False]
    assert matches(spark, ["12345", "12345\u0085"], lambda c: R.value_hit(c, "zip_code")) == [True, False]
    assert matches(spark, ["10.0.0.1\n"], lambda c: c.rlike(INET)) == [False]
    assert matches(spark, ["6ba7b810-9dad-11d1-80b4-00c04fd430c8\n"], lambda c: c.rlike(UUID)) == [False]


def test_every_form_of_ipv6(spark):
    good = ["::", "::1", "1::", "::FFFF:10.0.0.1", "2001:db8::1:192.0.2.1", "1:2:3:4:5::1.2.3.4", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::",
            "1:2:3:4:5:6:1.2.3.4", "::2:3:4:5:6:7:8"]
    bad = ["", ":", ":::", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8:9", "1::2::3", "1:2:3:4:5:6:7:1.2.3.4", "g::1", "1:2:3:4:5:6:7:8::"]
    assert matches(spark, good + bad, lambda c: c.rlike(INET)) == [True] * len(good) + [False] * len(bad)


def test_huge_numbers_stop_no_query(spark):
    assert spark.createDataFrame([(1e30,), (12345.0,), (99.5,)], "v double").select(R.as_text(F.col("v"), "double")).collect()[1][0] == "12345.0"
    rows = [("purchase", "2024-03-01T10:00:00", "prod_1", 2**62, 99999.0), ("purchase", "2024-03-01T10:00:00", "prod_2", 2, 1.5)]
    events = spark.createDataFrame(rows, "event_type string, timestamp string, product_id string, quantity bigint, price double")
    assert {r.product_id: r.total_revenue and float(r.total_revenue) for r in product_metrics(events).collect()} == {"prod_1": None, "prod_2": 3.0}


def test_unknown_types_are_hashed(spark):
    row = anonymize_by_type(spark.createDataFrame([("X123",)], "passport string"), {"passport": "passport"}, "k").first()
    assert len(row.passport) == 64


def test_text_after_an_object_makes_a_message_unreadable(spark):
    values = [b'{"event_id":"a"} xyz', b'{"event_id":"a"} ', b'{"event_id":"a","price":"NaN"}']
    df = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                               "kafka_partition int, kafka_offset bigint, broker_time timestamp, value binary")
    rows = sorted(decoded_events(df).collect(), key=lambda r: r.kafka_offset)
    assert [r.event_id for r in rows] == [None, "a", "a"] and rows[2].price is None


@pytest.mark.parametrize("value", ['{"event_id":"a"} xyz}', '{"event_id":"a"} {"event_id":"b"}', '{"event_id":"a"}] [{"event_id":"b"}',
                                   '{"event_id":"a"}} {"event_id":"b"', '{"event_id":"a"},{"event_id":"b"}', '[{"event_id":"a"}]', '{"event_id":"a"}, "b": {}'])
def test_only_whole_objects_are_decoded(spark, value):
    df = spark.createDataFrame([(0, 0, None, value.encode())], "kafka_partition int, kafka_offset bigint, broker_time timestamp, value binary")
    row = decoded_events(df).first()
    assert row.event_id is None


def test_a_dead_writers_lock_is_taken_over(spark):
    vault = fresh_path(spark, "vault-lock")
    V.init_vault(spark, vault)
    lock, fs = V.hadoop_path(spark, f"{vault}/{V.LOCK_NAME}")
    assert fs.createNewFile(lock)
    with pytest.raises(V.VaultBusy), V.writer_lock(spark, vault):
        pass
    fs.setTimes(lock, 1_000_000, -1)
    users = spark.createDataFrame([("u1", "a@example.com"), ("u1", None)], "user_id string, email string")
    types = {"user_id": "user_id", "email": "email"}
    first = V.anonymize_by_type_reversibly(spark, users, types, "k", vault).collect()
    again = V.anonymize_by_type_reversibly(spark, users, types, "k", vault)
    assert {r.user_id for r in first} == {r.user_id for r in again.collect()} and len({r.user_id for r in first}) == 1
    back = V.detokenize(again, {"user_id": ("user_id", "restored")}, V.read_vault(spark, vault))
    assert {r.restored for r in back.collect()} == {"u1"}


def test_visits_join_across_hours_and_end_after_the_gap(spark):
    # Event times are made up: seconds after 10:58:00.
    rows = [("a", 0), ("a", 300), ("a", 600), ("a", 901), ("a", 901), ("b", 100), (None, 5)]
    feed = spark.createDataFrame(rows, "user_token string, s int").selectExpr(
        "user_token", "timestamp_seconds(1710068280 + s) AS event_time", "if(s = 901, 'purchase', NULL) AS event_type")
    found = {(r.user_token, r.length_seconds, r.events, r.purchases, r.converted) for r in visit_summary(feed).collect()}
    assert found == {("a", 600, 3, 0, False), ("a", 0, 2, 2, True), ("b", 0, 1, 0, False)}
    assert {(r.user_token, r.events) for r in visit_summary(feed, 301).collect()} == {("a", 5), ("b", 1)}
