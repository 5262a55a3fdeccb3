"""Reports over the clickstream: pseudonymization, enrichment and event analytics.

Each function reads the input tables of ``data_dir`` and returns a lazy
DataFrame; ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from privlytics.operators import anonymize as anon
from privlytics.operators import events as ev
from privlytics.operators.policy import apply_policy, load_policy
from privlytics.plans import duckdb_sql as q
from privlytics.plans.common import EXAMPLE_AS_OF, EXAMPLE_KEY, anonymized_users, tables
from privlytics.session import fresh_path
from privlytics.sources.tables import write_table

K = EXAMPLE_KEY
ANON_USERS_SQL = q.anonymized_users_select(K)


def pseudonymize_ids(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Clickstream user ids beside their keyed tokens."""
    (events,) = tables(spark, data_dir, "click_events")
    return anon.pseudonymize(events.select("user_id"), ["user_id"], key, {"user_id": "user_token"})


PSEUDONYMIZE_IDS_SQL = f"SELECT user_id, {q.pseudonym('user_id', K)} AS user_token FROM click_events"


def anonymize_events(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Clickstream rows in anonymized form: user token, session digest, IP subnet, typed time and numbers."""
    (events,) = tables(spark, data_dir, "click_events")
    return anon.anonymize_events(events, key)


ANON_EVENTS_SQL = f"""SELECT event_id, {q.pseudonym('user_id', K)} AS user_token, event_type,
 {q.parse_ts('timestamp')} AS timestamp, page_url, referrer, device_type, browser,
 {q.hmac_hex('session_id', K)} AS session_hash, {q.mask_ip('ip_address')} AS ip_subnet, search_query, product_id,
 {q.to_int('quantity')} AS quantity, {q.money('price')} AS price, video_id,
 {q.to_int('duration_seconds')} AS duration_seconds FROM click_events"""
ANONYMIZE_EVENTS_SQL = ANON_EVENTS_SQL


def apply_event_policy(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """The clickstream rewritten exactly as the stored event policy declares."""
    events, policies = tables(spark, data_dir, "click_events", "field_policies")
    return apply_policy(events, load_policy(policies, "events", events.columns), key)


APPLY_EVENT_POLICY_SQL = f"""SELECT event_id, {q.pseudonym('user_id', K)} AS user_id, event_type, timestamp, page_url,
 referrer, device_type, browser, {q.hmac_hex('session_id', K)} AS session_id, {q.mask_ip('ip_address')} AS ip_address,
 search_query, product_id, quantity, price, video_id, duration_seconds FROM click_events"""


def enrich_events(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Each event with the generalized region of its user, joined through the pseudonymous token."""
    (events,) = tables(spark, data_dir, "click_events")
    return ev.enrich_events(events, anonymized_users(spark, data_dir, key), key)


ENRICH_EVENTS_SQL = f"""SELECT e.event_id, e.user_token, e.event_type, e.event_time, e.device_type, u.region
FROM (SELECT event_id, {q.pseudonym('user_id', K)} AS user_token, event_type, {q.parse_ts('timestamp')} AS event_time,
 device_type FROM click_events) e LEFT JOIN ({ANON_USERS_SQL}) u ON e.user_token = u.user_token"""


def daily_event_metrics(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Events, exact distinct users and mean duration per day, type, region and device."""
    (events,) = tables(spark, data_dir, "click_events")
    return ev.daily_event_metrics(events, anonymized_users(spark, data_dir, key), key)


DAILY_PAIRS_SQL = f"""SELECT CAST(e.event_time AS DATE) AS event_date, e.event_type, u.region, e.device_type,
 e.user_token, e.duration_seconds
FROM (SELECT {q.pseudonym('user_id', K)} AS user_token, event_type, {q.parse_ts('timestamp')} AS event_time,
 device_type, duration_seconds FROM click_events) e LEFT JOIN ({ANON_USERS_SQL}) u ON e.user_token = u.user_token"""

DAILY_EVENT_METRICS_SQL = f"""SELECT event_date, event_type, region, device_type, count(*) AS total_events,
 CAST(count(DISTINCT user_token) AS INTEGER) AS unique_users,
 CAST(CASE WHEN count(duration_seconds) = 0 THEN NULL
   ELSE trunc(sum(duration_seconds)::HUGEINT / count(duration_seconds)) END AS INTEGER) AS avg_session_duration
FROM ({DAILY_PAIRS_SQL}) GROUP BY ALL"""


def daily_unique_users_approx(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Daily event metrics with sketch-based distinct users, for clickstreams too large to count exactly."""
    (events,) = tables(spark, data_dir, "click_events")
    return ev.daily_unique_users_approx(events, anonymized_users(spark, data_dir, key), key)


def metrics_by_type(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Daily event metrics rolled up by event type: metric rows and mean events and users per row."""
    return ev.metrics_by_type(daily_event_metrics(spark, data_dir, key))


def metrics_by_region(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Daily event metrics rolled up by user region (NULL for unknown users)."""
    return ev.metrics_by_region(daily_event_metrics(spark, data_dir, key))


def metrics_by_device(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Daily event metrics rolled up by device type."""
    return ev.metrics_by_device(daily_event_metrics(spark, data_dir, key))


def _metrics_rollup_sql(key_col: str, events_name: str, users_name: str) -> str:
    return f"""SELECT {key_col}, count(*) AS metric_count, avg(CAST(total_events AS DOUBLE)) AS {events_name},
 avg(CAST(unique_users AS DOUBLE)) AS {users_name} FROM ({DAILY_EVENT_METRICS_SQL}) GROUP BY {key_col}"""


METRICS_BY_TYPE_SQL = _metrics_rollup_sql("event_type", "avg_events_per_day", "avg_unique_users")
METRICS_BY_REGION_SQL = _metrics_rollup_sql("region", "avg_events", "avg_users")
METRICS_BY_DEVICE_SQL = _metrics_rollup_sql("device_type", "avg_events", "avg_users")


def top_event_groups(spark: SparkSession, data_dir: str, key: str | bytes = K, n: int = 20) -> DataFrame:
    """The busiest (day, type, region, device) groups of the daily event metrics."""
    return ev.top_event_groups(daily_event_metrics(spark, data_dir, key), n)


TOP_EVENT_GROUPS_SQL = f"""SELECT event_date, event_type, region, device_type, total_events, unique_users
FROM ({DAILY_EVENT_METRICS_SQL}) ORDER BY total_events DESC, event_date ASC NULLS FIRST, event_type ASC NULLS FIRST,
 region ASC NULLS FIRST, device_type ASC NULLS FIRST LIMIT 20"""


def recent_events(spark: SparkSession, data_dir: str, key: str | bytes = K,
                  as_of: dt.datetime = EXAMPLE_AS_OF, days: int = 7) -> DataFrame:
    """Events and distinct users per day, type and device since ``as_of`` minus ``days``."""
    (events,) = tables(spark, data_dir, "click_events")
    recent = ev.apply_retention(events, as_of, days)  # skips old files; the anonymized rows carry typed times only
    return ev.recent_events(anon.anonymize_events(recent, key), as_of, days)


RECENT_EVENTS_SQL = f"""SELECT date_trunc('day', timestamp) AS event_day, event_type, device_type,
 count(*) AS event_count, count(DISTINCT user_token) AS unique_users
FROM ({ANON_EVENTS_SQL}) WHERE timestamp >= TIMESTAMP '2024-03-24 00:00:00' GROUP BY ALL"""


def product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, cart additions, purchases, conversion, revenue and mean price per day and product."""
    (events,) = tables(spark, data_dir, "click_events")
    return ev.product_metrics(events)


PRODUCT_METRICS_SQL = f"""WITH t AS (
 SELECT CAST({q.parse_ts('timestamp')} AS DATE) AS analysis_date, product_id, event_type,
  CAST(round({q.money('price')} * 100) AS BIGINT) AS pc, quantity FROM click_events),
g AS (SELECT analysis_date, product_id,
  CAST(count(*) FILTER (WHERE event_type = 'page_view') AS INTEGER) AS total_views,
  CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS INTEGER) AS total_add_to_cart,
  CAST(count(*) FILTER (WHERE event_type = 'purchase') AS INTEGER) AS total_purchases,
  sum(pc * quantity) FILTER (WHERE event_type = 'purchase') AS rev,
  sum(pc) FILTER (WHERE event_type = 'purchase') AS ps, count(pc) FILTER (WHERE event_type = 'purchase') AS pn
  FROM t WHERE product_id IS NOT NULL AND analysis_date IS NOT NULL GROUP BY ALL)
SELECT analysis_date, product_id, total_views, total_add_to_cart, total_purchases,
 CASE WHEN total_views > 0 AND (2 * total_purchases * 10000 + total_views) // (2 * total_views) <= 99999
  THEN CAST(CAST((2 * total_purchases * 10000 + total_views) // (2 * total_views) AS DECIMAL(20,0)) / 100
  AS DECIMAL(5,2)) END AS conversion_rate,
 CAST(CAST(rev AS DECIMAL(20,0)) / 100 AS DECIMAL(12,2)) AS total_revenue,
 CASE WHEN pn > 0 THEN CAST(CAST(sign(ps) * ((2 * abs(ps) + pn) // (2 * pn)) AS DECIMAL(20,0)) / 100
  AS DECIMAL(10,2)) END AS avg_price
FROM g"""


def token_match_rate(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Share of events per day whose user token finds an anonymized user."""
    (events,) = tables(spark, data_dir, "click_events")
    return ev.token_match_rate(events, anonymized_users(spark, data_dir, key), key)


TOKEN_MATCH_RATE_SQL = f"""WITH e AS (SELECT CAST({q.parse_ts('timestamp')} AS DATE) AS event_date,
 {q.pseudonym('user_id', K)} AS user_token FROM click_events),
u AS (SELECT DISTINCT user_token FROM ({ANON_USERS_SQL}))
SELECT event_date, count(*) AS events, count(u.user_token) AS matched, count(u.user_token) / count(*) AS match_rate
FROM e LEFT JOIN u ON e.user_token = u.user_token GROUP BY event_date"""


def bounded_preview(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` clickstream rows in a fixed total order, for inspection."""
    (events,) = tables(spark, data_dir, "click_events")
    return ev.bounded_preview(events, n)


BOUNDED_PREVIEW_SQL = f"""SELECT event_id, user_id, event_type, timestamp FROM click_events
ORDER BY {q.parse_ts('timestamp')} ASC NULLS LAST, timestamp ASC NULLS FIRST, event_id ASC NULLS FIRST,
 user_id ASC NULLS FIRST, event_type ASC NULLS FIRST, session_id ASC NULLS FIRST LIMIT 1000"""


def apply_retention(spark: SparkSession, data_dir: str, as_of: dt.datetime = EXAMPLE_AS_OF,
                    days: int = 14, report: str | None = None) -> DataFrame:
    """Clickstream rows inside the retention period before ``as_of``.

    The numbers of rows kept and dropped are stored in ``report``, by default a
    fresh folder ``retention_report-...`` of the work folder.
    """
    (events,) = tables(spark, data_dir, "click_events")
    write_table(ev.retention_counts(events, as_of, days), report or fresh_path(spark, "retention_report"))
    return ev.apply_retention(events, as_of, days)


APPLY_RETENTION_SQL = f"""SELECT * FROM click_events
WHERE {q.parse_ts('timestamp')} >= TIMESTAMP '2024-03-17 00:00:00'"""



def session_summary(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Per anonymized session: user token, device, first and last event, length, events and funnel steps."""
    (events,) = tables(spark, data_dir, "click_events")
    return ev.session_summary(anon.anonymize_events(events, key))


SESSION_SUMMARY_SQL = f"""SELECT session_hash, min(user_token) AS user_token, min(device_type) AS device_type,
 min(timestamp) AS first_event, max(timestamp) AS last_event,
 (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) // 1000000 AS duration_seconds, count(*) AS events,
 count(*) FILTER (WHERE event_type = 'page_view') AS page_views,
 count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_additions,
 count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
 count(*) FILTER (WHERE event_type = 'purchase') > 0 AS converted
FROM ({ANON_EVENTS_SQL}) WHERE session_hash IS NOT NULL GROUP BY session_hash"""


def search_terms(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Searches and distinct users per day and normalized, redacted search term."""
    (events,) = tables(spark, data_dir, "click_events")
    return ev.search_terms(anon.anonymize_events(events, key))


def device_browser_mix(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Events and distinct users per day, device type and browser."""
    (events,) = tables(spark, data_dir, "click_events")
    return ev.device_browser_mix(events, key)


DEVICE_BROWSER_MIX_SQL = f"""SELECT CAST({q.parse_ts('timestamp')} AS DATE) AS event_date, device_type, browser,
 count(*) AS events, count(DISTINCT {q.pseudonym('user_id', K)}) AS users FROM click_events GROUP BY ALL"""


def referrer_mix(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Events, sessions and converting sessions per day and referrer."""
    (events,) = tables(spark, data_dir, "click_events")
    return ev.referrer_mix(anon.anonymize_events(events, key))


REFERRER_MIX_SQL = f"""WITH s AS (SELECT CAST(timestamp AS DATE) AS event_date, referrer, session_hash, count(*) AS n,
  max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS bought FROM ({ANON_EVENTS_SQL}) GROUP BY ALL)
SELECT event_date, referrer, sum(n)::BIGINT AS events, count(session_hash) AS sessions,
 count(*) FILTER (WHERE session_hash IS NOT NULL AND bought = 1) AS converting_sessions FROM s GROUP BY ALL"""


def hourly_activity(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Events and distinct users per ISO weekday and UTC hour of day, for load planning."""
    (events,) = tables(spark, data_dir, "click_events")
    return ev.hourly_activity(events, key)


HOURLY_ACTIVITY_SQL = f"""SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
 count(*) AS events, count(DISTINCT tok) AS users
FROM (SELECT {q.parse_ts('timestamp')} AS ts, {q.pseudonym('user_id', K)} AS tok FROM click_events)
WHERE ts IS NOT NULL GROUP BY ALL"""


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share sessions, with their lift, for related-product suggestions."""
    (events,) = tables(spark, data_dir, "click_events")
    return ev.related_products(events)


RELATED_PRODUCTS_SQL = """WITH s AS (SELECT DISTINCT session_id, product_id FROM click_events
  WHERE session_id != '' AND product_id != ''),
n AS (SELECT product_id, count(*) AS sessions FROM s GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions_both
  FROM s a JOIN s b ON a.session_id = b.session_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, a.sessions AS sessions_a, b.sessions AS sessions_b, sessions_both,
 sessions_both::DOUBLE * (SELECT count(DISTINCT session_id) FROM s) / (a.sessions::DOUBLE * b.sessions) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b"""
