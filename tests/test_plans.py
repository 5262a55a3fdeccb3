"""Physical plans: no Python in the hot path, no needless shuffles, pruned scans, hidden keys."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from pyspark.sql import functions as F

from privlytics.functions.crypto import hmac_pads
from privlytics.functions.parse import not_before
from privlytics.plans import event_reports, user_reports
from privlytics.operators.anonymize import anonymize_users
from privlytics.plans.common import EXAMPLE_KEY, anonymized_users
from privlytics.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_anonymization_is_one_codegen_projection(spark, small):
    users = read_table(spark, small, "user_profiles")
    text = plan_text(anonymize_users(users, EXAMPLE_KEY))
    assert not any(node in text for node in PYTHON_NODES)
    assert "Exchange" not in text
    assert "* Project" in text  # "*" marks whole-stage code generation


def test_key_material_stays_out_of_plans(spark, small):
    text = plan_text(anonymized_users(spark, small))
    ipad, opad = hmac_pads(EXAMPLE_KEY)
    assert EXAMPLE_KEY not in text
    assert ipad.hex().upper() not in text.upper() and opad.hex().upper() not in text.upper()


def test_daily_metrics_aggregate_before_the_join(spark, small):
    text = plan_text(event_reports.daily_event_metrics(spark, small))
    assert not any(node in text for node in PYTHON_NODES)
    assert "partial_count" in text
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    events_schema = next(s for s in schemas if "duration_seconds" in s)
    assert set(re.findall(r"(\w+):", events_schema)) == {
        "user_id", "event_type", "timestamp", "device_type", "duration_seconds"}


def test_reports_keep_python_out(spark, small):
    for df in (user_reports.user_cohorts(spark, small), event_reports.product_metrics(spark, small),
               event_reports.token_match_rate(spark, small), user_reports.numeric_summary(spark, small)):
        text = plan_text(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_top_k_is_not_a_full_sort(spark, small):
    text = plan_text(event_reports.bounded_preview(spark, small))
    assert "TakeOrderedAndProject" in text


def test_inputs_are_read_as_they_are_stored(spark, small):
    for df in (anonymized_users(spark, small), event_reports.daily_event_metrics(spark, small)):
        assert "RoundRobinPartitioning" not in plan_text(df)


def test_bucketed_users_join_without_shuffling_users(spark, small):
    from privlytics.operators import events as ev
    from privlytics.plans import jobs

    users, events = jobs.tables(spark, small, "user_profiles", "click_events")
    jobs.run_anonymize_users(spark, users, EXAMPLE_KEY, "anonymized_users_bucketed", buckets=8)
    stored = spark.table("anonymized_users_bucketed")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        metrics = ev.daily_event_metrics(events, stored, EXAMPLE_KEY)
        text = plan_text(metrics)
        want = ev.daily_event_metrics(events, anonymized_users(spark, small), EXAMPLE_KEY)
        assert sorted(map(repr, metrics.collect())) == sorted(map(repr, want.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    scan = next(line for line in text.splitlines() if "anonymized_users_bucketed" in line and "Scan" in line)
    assert "SortMergeJoin" in text
    assert "Bucketed: true" in text or "SelectedBucketsCount" in text, scan


def test_retention_prunes_files_by_text(spark, small):
    for report in (event_reports.apply_retention, event_reports.recent_events):
        text = plan_text(report(spark, small))
        assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(timestamp,2024-03-\d\d\)", text)


def test_a_cutoff_judges_offsets_exactly(spark):
    # Made-up times around a cutoff at 2024-03-10 00:00 UTC.
    times = {"2024-03-09T20:00:00-05:00": True, "2024-03-09T18:59:59-05:00": False, "2024-03-10T00:00:00": True, "2024-03-10 01:00:00+02:00": False,
             "2024-03-09T23:59:59Z": False, "2024-03-09T06:00:00-18:00": True, "unknown": None, "2024-02-30T10:00:00": None, "": False}
    rows = spark.createDataFrame([(t,) for t in times], "t string")
    kept = {r.t for r in rows.where(not_before(F.col("t"), dt.datetime(2024, 3, 10))).collect()}
    assert kept == {t for t, k in times.items() if k}


def test_exact_summary_reads_its_table_once(spark, small):
    text = plan_text(user_reports.numeric_summary(spark, small))
    assert "user_profiles" not in text  # read before, to store the counts of values
