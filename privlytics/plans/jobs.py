"""End-to-end jobs: read raw inputs, anonymize, aggregate and write zones.

Every job writes each table once, counts rows while writing (``observe``,
no extra pass), and later steps read the written tables back, which cuts the
lineage: a lost executor recomputes from the last written table, not from the
raw export.  Targets default to fresh locations in the work folder
(``spark.checkpoint.dir``); production runs pass their own paths or catalog
table names.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from privlytics.functions.crypto import hmac_sha256_hex, pseudonym
from privlytics.functions.parse import INT_MAX, parse_iso_timestamp, to_int, to_money, utc_date
from privlytics.functions.text import mask_ip
from privlytics.operators import anonymize as anon
from privlytics.operators import discovery as D
from privlytics.operators import events as ev
from privlytics.operators import users as ua
from privlytics.operators.loads import rows_to_add
from privlytics.operators.policy import apply_policy, load_policy
from privlytics.plans import duckdb_sql as q
from privlytics.plans.common import EXAMPLE_KEY, SUMMARY_COLUMNS, tables
from privlytics.schemas import AUDIT_LOG, INPUT_TABLES, RAW_EVENTS, RAW_USERS
from privlytics.session import fresh_path
from privlytics.sources import files
from privlytics.sources.tables import append_table, read_stored, read_table, replace_table, write_table

K = EXAMPLE_KEY
ACTOR = "analytics-job"


@dataclass
class JobResult:
    """What a job wrote: its main table, row counts and the stored reports beside it."""
    table: DataFrame
    counts: dict[str, int] = field(default_factory=dict)
    reports: dict[str, DataFrame] = field(default_factory=dict)


def in_parallel(*steps: Callable[[], object]) -> list:
    """Run independent writes as concurrent Spark jobs and wait for all of them.

    Each job still spreads over the whole cluster; running them together keeps
    executors busy while another job waits on its slowest tasks.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def _counted_write(df: DataFrame, write, name: str) -> int:
    """Run ``write(df_observed)`` and return the number of rows written."""
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    try:
        return int(obs.get.get("rows", 0))
    except Py4JJavaError:  # Spark drops the counter together with a plan that turns out to be empty
        return 0


def store_reports(spark: SparkSession, target: str, counts: dict[str, int],
                  reports: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Write a job's reports beside its table ``target`` and return them as stored.

    A Parquet target gets a folder ``<target>_reports`` with one table per report, a
    catalog table gets tables named ``<target>_<report>``.  ``row_counts`` holds the
    job's own counts, one row each.
    """
    rows = spark.createDataFrame(list(counts.items()), "name string, row_count bigint")
    places = {name: f"{target.rstrip('/')}_reports/{name}" if "/" in target else f"{target}_{name}"
              for name in ["row_counts", *(reports or {})]}
    frames = {"row_counts": rows, **(reports or {})}
    in_parallel(*[lambda name=name, df=df: replace_table(df, places[name]) for name, df in frames.items()])
    return {name: read_stored(spark, place) for name, place in places.items()}


def stored_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the work folder and read back, for results that several others are made from."""
    folder = fresh_path(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


# --- users ----------------------------------------------------------------------


def run_anonymize_users(spark: SparkSession, users: DataFrame, key: str | bytes, target: str,
                        buckets: int | None = None, with_reports: bool = True) -> JobResult:
    """Append the anonymized form of ``users`` to ``target``, by default with reports.

    With ``buckets`` and a catalog ``target``, a new table is bucketed by
    ``user_token``, so the joins of clickstream metrics read it in place.
    """
    bucket_by = (buckets, "user_token") if buckets else None
    rows = _counted_write(anon.anonymize_users(users, key), lambda d: append_table(d, target, bucket_by=bucket_by),
                          "anonymized_users")
    stored = read_stored(spark, target)
    if not with_reports:
        return JobResult(stored, {"rows_written": rows})
    grouped = stored_once(ua.user_counts(stored), "user_counts")
    reports = {
        "users_by_region": ua.users_by(grouped, "region"),
        "users_by_age": ua.users_by(grouped, "age_bucket"),
        "users_by_tier": ua.users_by(grouped, "subscription_tier"),
        "numeric_summary": ua.numeric_summary_approx(stored, SUMMARY_COLUMNS),
        "duplicate_tokens": ua.duplicate_tokens(stored),
    }
    counts = {"rows_written": rows}
    return JobResult(stored, counts, store_reports(spark, target, counts, reports))


def anonymize_users_job(spark: SparkSession, data_dir: str, key: str | bytes = K, target: str | None = None) -> DataFrame:
    """Raw user export (declared schema) to anonymized user rows appended to a table."""
    (users,) = tables(spark, data_dir, "user_profiles")
    return run_anonymize_users(spark, users, key, target or fresh_path(spark, "anonymized_users")).table


ANONYMIZE_USERS_JOB_SQL = q.anonymized_users_select(K)


def run_cohort_analysis(spark: SparkSession, users: DataFrame, target: str) -> JobResult:
    """Replace the stored cohort table with the cohorts of anonymized ``users``."""
    cohorts = stored_once(ua.user_cohorts(users), "cohorts")
    rows = _counted_write(ua.cohort_table(cohorts), lambda d: replace_table(d, target), "user_cohorts")
    reports = {
        "top_cohorts": ua.top_cohorts(cohorts),
        "cohorts_by_region": ua.cohorts_by_region(cohorts),
        "cohorts_by_age": ua.cohorts_by_age(cohorts),
        "cohorts_by_tier": ua.cohorts_by_tier(cohorts),
    }
    counts = {"rows_written": rows}
    return JobResult(read_stored(spark, target), counts, store_reports(spark, target, counts, reports))


def cohort_analysis_job(spark: SparkSession, data_dir: str, key: str | bytes = K, target: str | None = None) -> DataFrame:
    """Anonymize the user export, then replace the stored cohort table with its cohorts."""
    (users,) = tables(spark, data_dir, "user_profiles")
    anonymized = fresh_path(spark, "anonymized_users")
    run_anonymize_users(spark, users, key, anonymized, with_reports=False)
    return run_cohort_analysis(spark, read_stored(spark, anonymized), target or fresh_path(spark, "user_cohorts")).table


def safe_cohorts_job(spark: SparkSession, data_dir: str, key: str | bytes = K, k: int = 5, target: str | None = None) -> DataFrame:
    """Replace the stored safe cohorts: signup cohorts of at least ``k`` people, smaller ones pooled.

    The reports beside them tell how many users were released with how many columns, and how many withheld.
    """
    (users,) = tables(spark, data_dir, "user_profiles")
    target = target or fresh_path(spark, "safe_cohorts")
    cohorts, withheld = ua.pool_small_cohorts(anon.anonymize_users(users, key), k)
    replace_table(cohorts, target)
    stored = read_stored(spark, target)
    released = stored.groupBy("columns_kept").agg(F.sum("total_users").alias("users"))
    store_reports(spark, target, {"rows_withheld": withheld}, {"users_released": released})
    return stored


def run_daily_event_metrics(spark: SparkSession, events: DataFrame, users: DataFrame, key: str | bytes,
                            target: str) -> JobResult:
    """Replace the stored daily metrics with those of raw ``events`` and anonymized ``users``."""
    metrics = ev.daily_event_metrics(events, users, key)
    rows = _counted_write(ev.metrics_table(metrics), lambda d: replace_table(d, target), "daily_event_metrics")
    stored = read_stored(spark, target)
    reports = {
        "top_event_groups": ev.top_event_groups(stored),
        "metrics_by_type": ev.metrics_by_type(stored),
        "metrics_by_region": ev.metrics_by_region(stored),
        "metrics_by_device": ev.metrics_by_device(stored),
    }
    counts = {"rows_written": rows}
    return JobResult(stored, counts, store_reports(spark, target, counts, reports))


def daily_event_metrics_job(spark: SparkSession, data_dir: str, key: str | bytes = K,
                            target: str | None = None) -> DataFrame:
    """Anonymize the user export, then replace the stored daily metrics of the clickstream."""
    users, events = tables(spark, data_dir, "user_profiles", "click_events")
    anonymized = fresh_path(spark, "anonymized_users")
    run_anonymize_users(spark, users, key, anonymized, with_reports=False)
    return run_daily_event_metrics(spark, events, read_stored(spark, anonymized), key,
                                   target or fresh_path(spark, "daily_event_metrics")).table


# --- raw events -------------------------------------------------------------------

RAW_EVENT_COLUMNS = ["event_id", "user_id", "event_type", "event_time", "event_date", "page_url", "referrer",
                     "device_type", "browser", "session_id", "ip_address", "search_query", "product_id", "quantity",
                     "price", "video_id", "duration_seconds"]


def quarantine_reason(events: DataFrame) -> Column:
    """Name of the first failed validity check, or NULL for a valid event."""
    return (F.when(F.col("event_id").isNull(), F.lit("missing_event_id"))
            .when(F.col("user_id").isNull(), F.lit("missing_user_id"))
            .when(F.col("event_type").isNull(), F.lit("missing_event_type"))
            .when(parse_iso_timestamp(F.col("timestamp")).isNull(), F.lit("bad_timestamp")))


def typed_raw_events(events: DataFrame) -> DataFrame:
    """Valid events with typed time, date and numbers; text untouched."""
    t = parse_iso_timestamp(F.col("timestamp"))
    valid = events.filter(quarantine_reason(events).isNull())
    return valid.select(
        "event_id", "user_id", "event_type", t.alias("event_time"), utc_date(t).alias("event_date"),
        "page_url", "referrer", "device_type", "browser", "session_id", "ip_address", "search_query", "product_id",
        to_int(F.col("quantity")).alias("quantity"), to_money(F.col("price")).alias("price"), "video_id",
        to_int(F.col("duration_seconds")).alias("duration_seconds"),
    )


def run_ingest_raw_events(spark: SparkSession, events: DataFrame, raw_zone: str, quarantine: str,
                          mode: str = "overwrite") -> JobResult:
    """Write valid events to the raw zone by event date and quarantine the rest with a reason.

    The zone and the quarantine then hold this batch, so that a repeated run changes
    nothing; ``mode="append"`` adds a further batch to them.
    """
    valid = typed_raw_events(events)
    bad = events.withColumn("reason", quarantine_reason(events)).filter(F.col("reason").isNotNull())
    valid_rows, bad_rows = in_parallel(
        lambda: _counted_write(valid, lambda d: write_table(d, raw_zone, mode, ["event_date"]), "raw_events"),
        lambda: _counted_write(bad, lambda d: write_table(d, quarantine, mode), "quarantine"),
    )
    stored = spark.read.schema(valid.schema).parquet(raw_zone).select(*RAW_EVENT_COLUMNS)
    counts = {"rows_read": valid_rows + bad_rows, "rows_written": valid_rows, "rows_quarantined": bad_rows}
    reports = store_reports(spark, raw_zone, counts)
    return JobResult(stored, counts, {**reports, "quarantine": spark.read.schema(bad.schema).parquet(quarantine)})


INGEST_RAW_EVENTS_JOB_SQL = f"""SELECT event_id, user_id, event_type, ts AS event_time, CAST(ts AS DATE) AS event_date,
 page_url, referrer, device_type, browser, session_id, ip_address, search_query, product_id,
 {q.to_int('quantity')} AS quantity, {q.money('price')} AS price, video_id,
 {q.to_int('duration_seconds')} AS duration_seconds
FROM (SELECT *, {q.parse_ts('timestamp')} AS ts FROM click_events)
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL"""


def ingest_raw_events_job(spark: SparkSession, data_dir: str, raw_zone: str | None = None,
                          quarantine: str | None = None) -> DataFrame:
    """Write valid clickstream rows to the raw zone by event date; quarantine the rest."""
    (events,) = tables(spark, data_dir, "click_events")
    return run_ingest_raw_events(spark, events, raw_zone or fresh_path(spark, "raw_events"),
                                 quarantine or fresh_path(spark, "quarantine_events")).table


# --- loads ----------------------------------------------------------------------------


def run_load_users_if_absent(spark: SparkSession, arrivals: DataFrame, key: str | bytes, target: str) -> JobResult:
    """Append arrivals whose token is new to the anonymized user table at ``target``.

    Existing rows win; among arrivals of one token the smallest ``arrival_seq``
    wins.  A repeated or resumed load adds nothing.
    """
    before = read_stored(spark, target)
    batch = anon.anonymize_users(arrivals, key, keep=("arrival_seq",))
    new = rows_to_add(before, batch, "user_token", "arrival_seq").select(*before.columns)
    rows_before = before.count()  # Parquet answers a bare count from file footers
    added = _counted_write(new, lambda d: append_table(d, target), "loaded_users")
    counts = {"rows_before": rows_before, "rows_added": added, "rows_after": rows_before + added}
    return JobResult(read_stored(spark, target), counts, store_reports(spark, target, counts))


LOAD_USERS_IF_ABSENT_JOB_SQL = f"""WITH t AS ({q.anonymized_users_select(K)}),
b AS ({q.anonymized_users_select(K, "user_arrivals", keep=("arrival_seq",))}),
f AS (SELECT * EXCLUDE (arrival_seq, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_token ORDER BY arrival_seq) AS rn FROM b) WHERE rn = 1)
SELECT * FROM t
UNION ALL
SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.user_token IS NOT DISTINCT FROM f.user_token)"""


def load_users_if_absent_job(spark: SparkSession, data_dir: str, key: str | bytes = K,
                             target: str | None = None) -> DataFrame:
    """Load the user export, then the batch of arrivals, into an anonymized user table."""
    users, arrivals = tables(spark, data_dir, "user_profiles", "user_arrivals")
    if target is None:
        target = fresh_path(spark, "anonymized_users")
        run_anonymize_users(spark, users, key, target)
    return run_load_users_if_absent(spark, arrivals, key, target).table


# --- discovery --------------------------------------------------------------------


def run_pii_discovery(spark: SparkSession, users: DataFrame, policies: DataFrame, key: str | bytes,
                      root: str) -> JobResult:
    """Profile a table, audit it against its policy and anonymize it.

    Columns in the policy follow their rule; columns outside it that the
    report flags for anonymization are replaced by their keyed digest.
    """
    report_path, audit_path, table_path = f"{root}/pii_field_report", f"{root}/policy_audit", f"{root}/anonymized"
    write_table(D.pii_field_report(users), report_path)
    report = spark.read.parquet(report_path)
    policy = policies.filter(F.col("dataset") == "users")
    write_table(D.policy_audit(report, policy), audit_path)
    rules = load_policy(policies, "users", users.columns)
    listed = {r.field_name for r in rules}
    # One row per column of the table: bounded by the schema, not the data.
    flagged = {r["column_name"] for r in report.filter("requires_anonymization").select("column_name").collect()}
    missed = [c for c in users.columns if c in flagged and c not in listed]
    anonymized = apply_policy(users, rules, key)
    anonymized = anonymized.select(*[
        hmac_sha256_hex(F.col(c).cast("string"), key).alias(c) if c in missed else F.col(c) for c in anonymized.columns
    ])
    rows = _counted_write(anonymized, lambda d: write_table(d, table_path), "pii_discovery")
    reports = {"pii_field_report": report, "policy_audit": spark.read.parquet(audit_path)}
    return JobResult(spark.read.parquet(table_path), {"rows_written": rows, "missed_columns": len(missed)}, reports)


def pii_discovery_job(spark: SparkSession, data_dir: str, key: str | bytes = K, root: str | None = None) -> DataFrame:
    """Profile the user export, audit it against its policy and anonymize it."""
    users, policies = tables(spark, data_dir, "user_profiles", "field_policies")
    return run_pii_discovery(spark, users, policies, key, root or fresh_path(spark, "pii_discovery")).table


# --- zones ---------------------------------------------------------------------------

ZONES = ("raw", "anonymized", "analytics")


def anonymize_raw_zone_events(raw_events: DataFrame, key: str | bytes) -> DataFrame:
    """Anonymized event rows from typed raw-zone events (``event_date`` kept for partitioning)."""
    c = F.col
    return raw_events.select(
        "event_id", pseudonym(c("user_id"), key).alias("user_token"), "event_type",
        c("event_time").alias("timestamp"), "page_url", "referrer", "device_type", "browser",
        hmac_sha256_hex(c("session_id"), key).alias("session_hash"), mask_ip(c("ip_address")).alias("ip_subnet"),
        "search_query", "product_id", "quantity", "price", "video_id", "duration_seconds", "event_date",
    )


def _governance_rows(spark: SparkSession, run_id: str, counts: dict[str, int], root: str) -> None:
    """Append one audit row per written table of people's data and one lineage row per step.

    A count beyond the audit column's integer range is left out there; ``details``
    always has it in full.
    """
    now = dt.datetime.now(dt.timezone.utc)
    audit = [
        (event_type, None, table, operation, counts[table] if counts[table] <= INT_MAX else None, ACTOR, None, now,
         {"run_id": run_id, "records": str(counts[table])})
        for event_type, operation, written in (("raw_write", "write", ("raw_users", "raw_events")),
                                               ("anonymization", "anonymize", ("anonymized_users", "anonymized_events")))
        for table in written
    ]
    spark.createDataFrame(audit, AUDIT_LOG).write.mode("append").parquet(f"{root}/governance/privacy_audit_log")
    steps = [
        ("user_profiles", "raw_users", "ingest"), ("click_events", "raw_events", "ingest"),
        ("raw_users", "anonymized_users", "anonymize"), ("raw_events", "anonymized_events", "anonymize"),
        ("anonymized_users", "user_cohorts", "aggregate"), ("anonymized_events", "daily_event_metrics", "aggregate"),
        ("anonymized_users", "daily_event_metrics", "aggregate"), ("anonymized_events", "product_metrics", "aggregate"),
    ]
    lineage = [(s, t, kind, counts[t], now, run_id, "success") for s, t, kind in steps]
    lineage_schema = ("source_table string, target_table string, transformation_type string, "
                      "records_processed bigint, processing_timestamp timestamp, spark_job_id string, status string")
    spark.createDataFrame(lineage, lineage_schema).write.mode("append").parquet(f"{root}/governance/data_lineage")


def run_publish_zones(spark: SparkSession, users: DataFrame, events: DataFrame, key: str | bytes,
                      root: str) -> JobResult:
    """Write raw, anonymized and analytics tables to three zones under ``root``.

    Raw users and events land in ``raw`` (invalid events in ``quarantine``);
    the anonymized and the analytics tables are made from the written raw tables,
    so events in quarantine are in none of them.  Each table is written once,
    counted while writing, and recorded in the audit log and the lineage.  A
    repeated run replaces the tables and adds to the log and the lineage.
    """
    run_id = f"{spark.sparkContext.applicationId}-{uuid.uuid4().hex[:8]}"
    counts: dict[str, int] = {}
    zone = {z: f"{root}/{z}" for z in ZONES}
    raw_users_path, raw_events_path = f"{zone['raw']}/raw_users", f"{zone['raw']}/raw_events"
    anon_users_path = f"{zone['anonymized']}/anonymized_users"
    counts["raw_users"], ingest = in_parallel(
        lambda: _counted_write(anon.conform_user_types(users), lambda d: write_table(d, raw_users_path), "raw_users"),
        lambda: run_ingest_raw_events(spark, events, raw_events_path, f"{root}/quarantine/raw_events"),
    )
    counts["raw_events"] = ingest.counts["rows_written"]
    raw_users = spark.read.parquet(raw_users_path)
    raw_events = ingest.table
    counts["anonymized_users"], counts["anonymized_events"] = in_parallel(
        lambda: _counted_write(anon.anonymize_users(raw_users, key), lambda d: write_table(d, anon_users_path),
                               "anonymized_users"),
        lambda: _counted_write(
            anonymize_raw_zone_events(raw_events, key),
            lambda d: write_table(d, f"{zone['anonymized']}/anonymized_events", partition_by=["event_date"]),
            "anonymized_events"),
    )
    anonymized_users = spark.read.parquet(anon_users_path)
    valid_events = raw_events.withColumn("timestamp", F.col("event_time").cast("string"))
    counts["user_cohorts"], counts["product_metrics"], counts["daily_event_metrics"] = in_parallel(
        lambda: _counted_write(ua.cohort_table(ua.user_cohorts(anonymized_users)),
                               lambda d: write_table(d, f"{zone['analytics']}/user_cohorts"), "user_cohorts"),
        lambda: _counted_write(ev.product_metrics(valid_events),
                               lambda d: write_table(d, f"{zone['analytics']}/product_metrics"), "product_metrics"),
        lambda: _counted_write(
            ev.metrics_table(ev.daily_event_metrics(valid_events, anonymized_users, key)),
            lambda d: write_table(d, f"{zone['analytics']}/daily_event_metrics", partition_by=["event_date"]),
            "daily_event_metrics"),
    )
    _governance_rows(spark, run_id, counts, root)
    written = [("raw", "raw_users"), ("raw", "raw_events"), ("anonymized", "anonymized_users"),
               ("anonymized", "anonymized_events"), ("analytics", "user_cohorts"),
               ("analytics", "daily_event_metrics"), ("analytics", "product_metrics")]
    summary = spark.createDataFrame([(z, t, counts[t]) for z, t in written],
                                    "zone string, table_name string, row_count bigint")
    return JobResult(summary, counts)


def publish_zones_job(spark: SparkSession, data_dir: str, key: str | bytes = K, root: str | None = None) -> DataFrame:
    """Write raw, anonymized and analytics tables to three zones; return rows per table."""
    users, events = tables(spark, data_dir, "user_profiles", "click_events")
    return run_publish_zones(spark, users, events, key, root or fresh_path(spark, "zones")).table


def privacy_audit_log(spark: SparkSession, data_dir: str, key: str | bytes = K, root: str | None = None) -> DataFrame:
    """The audit rows appended by one run of the zone publishing job."""
    root = root or fresh_path(spark, "zones")
    users, events = tables(spark, data_dir, "user_profiles", "click_events")
    run_publish_zones(spark, users, events, key, root)
    return spark.read.parquet(f"{root}/governance/privacy_audit_log")


def data_lineage(spark: SparkSession, data_dir: str, key: str | bytes = K, root: str | None = None) -> DataFrame:
    """The lineage rows appended by one run of the zone publishing job."""
    root = root or fresh_path(spark, "zones")
    users, events = tables(spark, data_dir, "user_profiles", "click_events")
    run_publish_zones(spark, users, events, key, root)
    return spark.read.parquet(f"{root}/governance/data_lineage")


# --- publishing and exports -------------------------------------------------------------

TOPIC = "user-events"


def event_messages(events: DataFrame) -> DataFrame:
    """One unkeyed UTF-8 JSON message per row; NULL columns are left out of the object."""
    return events.select(F.lit(None).cast("binary").alias("msg_key"),
                         F.to_json(F.struct(*[F.col(c) for c in events.columns])).alias("value"))


def run_publish_events(events: DataFrame, sink: str | dict[str, str]) -> int:
    """Publish messages to a Kafka topic (``sink`` a dict of Kafka options with
    ``kafka.bootstrap.servers``) or to a Parquet folder standing in for it.
    Returns the number of messages sent."""
    messages = event_messages(events)
    if isinstance(sink, dict):
        kafka = messages.select(F.col("msg_key").alias("key"), "value")
        options = {"topic": TOPIC, **sink}
        return _counted_write(kafka, lambda d: d.write.format("kafka").options(**options).save(), "published")
    return _counted_write(messages, lambda d: d.write.mode("append").parquet(sink), "published")


def publish_events_job(spark: SparkSession, data_dir: str, sink: str | None = None) -> DataFrame:
    """Publish every clickstream row as an unkeyed JSON message to a stand-in sink."""
    (events,) = tables(spark, data_dir, "click_events")
    sink = sink or fresh_path(spark, "published_events")
    sent, rows = run_publish_events(events, sink), events.count()
    store_reports(spark, sink, {"input_rows": rows, "sent_messages": sent})
    if sent != rows:
        raise RuntimeError(f"{sent} messages were sent for {rows} events")
    return spark.read.parquet(sink)


EXPORT_USERS_CSV_SQL = "SELECT * FROM user_profiles"


def export_users_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The user export written as CSV with a header in table order, read back."""
    (users,) = tables(spark, data_dir, "user_profiles")
    path = path or fresh_path(spark, "users_csv")
    files.write_csv(users, path)
    return files.read_csv(spark, path, RAW_USERS)


EXPORT_EVENTS_JSONL_SQL = "SELECT * FROM click_events"


def export_events_jsonl(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The clickstream written as JSON Lines, read back with its schema."""
    (events,) = tables(spark, data_dir, "click_events")
    path = path or fresh_path(spark, "events_jsonl")
    files.write_jsonl(events, path)
    return files.scan_jsonl(spark, path, RAW_EVENTS)


def count_rows(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows of each named table, repeats included, to reconcile loads and writes."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every input table, repeats included."""
    names = list(INPUT_TABLES)
    frames = [read_table(spark, data_dir, n) for n in names]
    return count_rows(dict(zip(names, frames)))


ROW_COUNTS_SQL = "\nUNION ALL\n".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in INPUT_TABLES)
