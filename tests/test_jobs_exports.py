"""Jobs that write: exports, publishing, loads, ingestion, zones, audit and lineage."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from privlytics.operators import users as ua
from privlytics.plans import event_reports, jobs
from privlytics.plans.common import SUMMARY_COLUMNS, anonymized_users, tables
from privlytics.schemas import RAW_EVENTS, RAW_USERS
from privlytics.session import fresh_path
from privlytics.sources import files


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_csv_round_trip_keeps_null_and_empty_apart(spark):
    # Made-up rows with awkward text: empty vs NULL, commas, quotes, spaces, line breaks, non-ASCII.
    rows = [("user_000001", "", None, ' lead, "quoted" ', "Zoë\nÇelik", 7, 1.5),
            ("user_000002", None, "", "plain", "名前", None, 1e-7),
            ("user_000002", None, "", "plain", "名前", None, 1e-7)]
    base = spark.createDataFrame(rows, "user_id string, email string, phone string, first_name string, "
                                       "last_name string, age bigint, lifetime_value double")
    df = base.select(*[(F.col(f.name) if f.name in base.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in RAW_USERS.fields])
    path = fresh_path(spark, "csv-test")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, RAW_USERS)
    assert multiset(back) == multiset(df)
    header = next(p for p in spark.read.text(path).collect() if p.value.startswith("user_id"))
    assert header.value.split(",") == [f.name for f in RAW_USERS.fields]


def test_export_users_csv_is_lossless(spark, odd):
    (users,) = tables(spark, odd, "user_profiles")
    assert multiset(jobs.export_users_csv(spark, odd)) == multiset(users)


def test_export_events_jsonl_is_lossless(spark, odd):
    (events,) = tables(spark, odd, "click_events")
    path = fresh_path(spark, "jsonl-test")
    back = jobs.export_events_jsonl(spark, odd, path)
    assert multiset(back) == multiset(events)
    first = spark.read.text(path).first().value
    assert all(v is not None for v in json.loads(first).values())


def test_published_messages_parse_back_to_the_events(spark, odd):
    (events,) = tables(spark, odd, "click_events")
    sink = fresh_path(spark, "published")
    sent = jobs.run_publish_events(events, sink)
    assert sent == events.count()
    messages = spark.read.parquet(sink)
    assert messages.filter(F.col("msg_key").isNotNull()).count() == 0
    parsed = messages.select(F.from_json("value", RAW_EVENTS).alias("e")).select("e.*")
    assert multiset(parsed) == multiset(events)


def test_load_if_absent_laws(spark, odd):
    target = fresh_path(spark, "load-target")
    users, arrivals = tables(spark, odd, "user_profiles", "user_arrivals")
    jobs.run_anonymize_users(spark, users, "k", target)
    before = spark.read.parquet(target)
    before_rows = multiset(before)
    result = jobs.run_load_users_if_absent(spark, arrivals, "k", target)
    batch = jobs.anon.anonymize_users(arrivals, "k", keep=("arrival_seq",))
    existing = {r.user_token for r in before.select("user_token").distinct().collect()}
    firsts = {}
    for r in sorted(batch.collect(), key=lambda r: r.arrival_seq):
        if r.user_token not in existing and r.user_token not in firsts:
            firsts[r.user_token] = tuple(r)[1:]
    after = multiset(result.table)
    assert after == before_rows + Counter(firsts.values())
    assert result.counts["rows_added"] == len(firsts)
    again = jobs.run_load_users_if_absent(spark, arrivals, "k", target)
    assert again.counts["rows_added"] == 0
    assert multiset(again.table) == after


def test_ingest_splits_every_row(spark, odd):
    (events,) = tables(spark, odd, "click_events")
    result = jobs.run_ingest_raw_events(spark, events, fresh_path(spark, "raw"), fresh_path(spark, "bad"))
    assert result.counts["rows_read"] == events.count()
    assert result.table.count() == result.counts["rows_written"]
    reasons = {r.reason for r in result.reports["quarantine"].select("reason").distinct().collect()}
    assert reasons <= {"missing_event_id", "missing_user_id", "missing_event_type", "bad_timestamp"}
    assert result.table.columns == jobs.RAW_EVENT_COLUMNS


def test_publish_zones_audit_and_lineage(spark, odd):
    root = fresh_path(spark, "zones-test")
    summary = {(r.zone, r.table_name): r.row_count for r in jobs.publish_zones_job(spark, odd, root=root).collect()}
    (users, events) = tables(spark, odd, "user_profiles", "click_events")
    assert len(summary) == 7
    assert summary[("raw", "raw_users")] == users.count()
    assert summary[("anonymized", "anonymized_users")] == users.count()
    assert summary[("anonymized", "anonymized_events")] == summary[("raw", "raw_events")]
    for zone, table in summary:
        assert spark.read.parquet(f"{root}/{zone}/{table}").count() == summary[(zone, table)]
    anon_cols = set(spark.read.parquet(f"{root}/anonymized/anonymized_users").columns)
    assert not anon_cols & {"user_id", "email", "first_name", "last_name", "phone"}
    assert "session_id" not in spark.read.parquet(f"{root}/anonymized/anonymized_events").columns
    audit = spark.read.parquet(f"{root}/governance/privacy_audit_log")
    assert audit.count() == 4 and audit.filter(F.col("user_id").isNotNull()).count() == 0
    lineage = spark.read.parquet(f"{root}/governance/data_lineage").collect()
    assert len(lineage) == 8 and all(r.status == "success" for r in lineage)
    again = jobs.run_publish_zones(spark, users, events, "fixture-key", root)
    assert {(r.zone, r.table_name): r.row_count for r in again.table.collect()} == summary
    log = spark.read.parquet(f"{root}/governance/privacy_audit_log")
    assert log.count() == 8
    age = log.agg(F.max(F.abs(F.unix_timestamp(F.current_timestamp()) - F.unix_timestamp("timestamp")))).first()[0]
    assert age < 3600  # true times, not shifted by a time zone


def test_ingest_without_valid_rows(spark, odd):
    stored = fresh_path(spark, "untyped-events")
    tables(spark, odd, "click_events")[0].where("event_type IS NULL").write.parquet(stored)
    result = jobs.run_ingest_raw_events(spark, spark.read.parquet(stored), fresh_path(spark, "raw"), fresh_path(spark, "bad"))
    assert result.table.count() == 0 and result.counts["rows_quarantined"] > 0


def test_jobs_store_their_reports(spark, odd):
    target = fresh_path(spark, "reported-users")
    stored = jobs.anonymize_users_job(spark, odd, target=target)
    by_region = {r.region: r for r in spark.read.parquet(f"{target}_reports/users_by_region").collect()}
    assert set(by_region) == {r.region for r in stored.select("region").distinct().collect()}
    assert spark.read.parquet(f"{target}_reports/row_counts").first().row_count == stored.count()
    cohorts = fresh_path(spark, "reported-cohorts")
    table = jobs.cohort_analysis_job(spark, odd, target=cohorts)
    assert table.agg(F.sum("total_users")).first()[0] == stored.count()
    top = [r.total_revenue for r in spark.read.parquet(f"{cohorts}_reports/top_cohorts").collect()]
    assert len(top) == 10 and max(top) == max(r.total_revenue for r in ua.user_cohorts(stored).collect() if r.total_revenue is not None)
    metrics = fresh_path(spark, "reported-metrics")
    daily = jobs.daily_event_metrics_job(spark, odd, target=metrics)
    top_groups = spark.read.parquet(f"{metrics}_reports/top_event_groups")
    assert top_groups.count() == 20
    assert top_groups.agg(F.max("total_events")).first()[0] == daily.agg(F.max("total_events")).first()[0]


def test_retention_report_counts_every_row(spark, odd):
    report = fresh_path(spark, "retention")
    kept = event_reports.apply_retention(spark, odd, report=report).count()
    row = spark.read.parquet(report).first()
    assert row.kept == kept and row.kept + row.dropped == tables(spark, odd, "click_events")[0].count()


def test_exact_quartiles_match_a_brute_force(spark, odd):
    users = jobs.anon.conform_user_types(tables(spark, odd, "user_profiles")[0])
    got = {r.column_name: r for r in ua.numeric_summary(users, SUMMARY_COLUMNS).collect()}
    for col in SUMMARY_COLUMNS:
        values = sorted(float(r[0]) for r in users.select(col).collect() if r[0] is not None)
        n = len(values)
        for name, p in ua.QUANTILES:
            rank = max(1, -(-int(p * n * 1_000_000) // 1_000_000))
            assert getattr(got[col], name) == values[rank - 1]
        assert got[col]["count"] == n and got[col].min == values[0] and got[col].max == values[-1]


def test_approximate_quartiles_stay_within_one_percent_of_rank(spark, sf001):
    users = jobs.anon.conform_user_types(tables(spark, sf001, "user_profiles")[0])
    got = {r.column_name: r for r in ua.numeric_summary_approx(users, SUMMARY_COLUMNS).collect()}
    for col in SUMMARY_COLUMNS:
        values = sorted(float(r[0]) for r in users.select(col).collect() if r[0] is not None)
        n = len(values)
        for name, p in ua.QUANTILES:
            v = getattr(got[col], name)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            exact = max(1, -(-int(p * n * 1_000_000) // 1_000_000))
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n


def test_anonymized_users_hold_no_raw_identifiers(spark, odd):
    anon = anonymized_users(spark, odd)
    raw = tables(spark, odd, "user_profiles")[0]
    secrets_ = {v for r in raw.select("user_id", "email", "first_name", "last_name", "phone").collect()
                for v in r if v}
    for r in anon.collect():
        assert not any(v in secrets_ for v in r if isinstance(v, str))
