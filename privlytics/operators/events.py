"""Clickstream analytics: enrichment, daily metrics, products, recency, retention.

The clickstream is the largest input and its user column is heavily skewed
(one monitoring account can hold a large share of all rows).  Every job that
needs the user's region therefore aggregates events per (day, type, device,
user token) *before* the join: partial aggregation collapses a hot account to
a few rows per task, so neither the shuffle nor the join sees the skew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from privlytics.functions.crypto import pseudonym
from privlytics.functions.numeric import cents, int_div, mean_to_cents, rounded_ratio
from privlytics.functions.parse import not_before, parse_iso_timestamp, timestamp_literal, utc_date
from privlytics.operators.discovery import redact_free_text

METRIC_KEYS = ["event_date", "event_type", "region", "device_type"]


def event_keys(events: DataFrame) -> DataFrame:
    """User id, UTC date, type, device and duration of every raw event."""
    return events.select(
        "user_id",
        utc_date(parse_iso_timestamp(F.col("timestamp"))).alias("event_date"),
        "event_type", "device_type", F.col("duration_seconds").cast("bigint").alias("duration_seconds"),
    )


def _user_regions(users: DataFrame) -> DataFrame:
    """(user_token, region) of every anonymized user row; repeated tokens stay."""
    return users.select("user_token", "region")


def enrich_events(events: DataFrame, users: DataFrame, key: str | bytes) -> DataFrame:
    """Each event paired with the region of every user row of its token.

    Events of unknown users keep one row with NULL region (distinct from
    'Other').  Spark picks the join strategy from the users' measured size.
    """
    ev = events.select(
        "event_id", pseudonym(F.col("user_id"), key).alias("user_token"), "event_type",
        parse_iso_timestamp(F.col("timestamp")).alias("event_time"), "device_type",
    )
    return ev.join(_user_regions(users), "user_token", "left").select(
        "event_id", "user_token", "event_type", "event_time", "device_type", "region"
    )


def daily_pairs(keyed_events: DataFrame, users: DataFrame, key: str | bytes | None = None) -> DataFrame:
    """Event counts per (day, type, device, token) joined to the token's user rows.

    ``keyed_events`` has ``event_date``, ``event_type``, ``device_type``,
    ``duration_seconds`` and either ``user_token`` (anonymized events) or the
    raw ``user_id`` (see :func:`event_keys`).  Raw ids are counted first and
    tokenized after, so the keyed hash runs once per (day, type, device, user)
    instead of once per event; ids that share a token (NULL and '') merge in
    the next aggregation.
    """
    id_col = "user_token" if "user_token" in keyed_events.columns else "user_id"
    per_user = keyed_events.groupBy("event_date", "event_type", "device_type", id_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("duration_seconds").alias("dur_sum"),
        F.count("duration_seconds").alias("dur_n"),
    )
    if id_col == "user_id":
        if key is None:
            raise ValueError("raw user ids need the key that tokenizes them")
        per_user = per_user.select(pseudonym(F.col("user_id"), key).alias("user_token"),
                                   "event_date", "event_type", "device_type", "n", "dur_sum", "dur_n")
    return per_user.join(_user_regions(users), "user_token", "left")


def daily_event_metrics(events: DataFrame, users: DataFrame, key: str | bytes) -> DataFrame:
    """Events, distinct users and mean video duration per day, type, region and device.

    Every (event, user row of its token) pair counts; an event without a user
    row forms one pair with NULL region.  ``unique_users`` is exact: pairs are
    reduced to one row per group and token, then counted.
    ``avg_session_duration`` is the mean of non-NULL durations over pairs,
    truncated toward zero.
    """
    return daily_metrics_from_pairs(daily_pairs(event_keys(events), users, key))


def daily_metrics_from_pairs(pairs: DataFrame) -> DataFrame:
    """Exact daily metrics from :func:`daily_pairs` rows."""
    per_token = pairs.groupBy(*METRIC_KEYS, "user_token").agg(
        F.sum("n").alias("n"), F.sum("dur_sum").alias("dur_sum"), F.sum("dur_n").alias("dur_n")
    )
    return per_token.groupBy(*METRIC_KEYS).agg(
        F.sum("n").cast("bigint").alias("total_events"),
        F.count("user_token").cast("int").alias("unique_users"),
        int_div(F.sum("dur_sum"), F.sum("dur_n")).cast("int").alias("avg_session_duration"),
    )


def daily_unique_users_approx(events: DataFrame, users: DataFrame, key: str | bytes, rsd: float = 0.01) -> DataFrame:
    """As :func:`daily_event_metrics` with a HyperLogLog++ distinct-user estimate,
    one aggregation stage less for clickstreams too large for exact counting."""
    pairs = daily_pairs(event_keys(events), users, key)
    return pairs.groupBy(*METRIC_KEYS).agg(
        F.sum("n").cast("bigint").alias("total_events"),
        F.approx_count_distinct("user_token", rsd).cast("bigint").alias("approx_unique_users"),
        int_div(F.sum("dur_sum"), F.sum("dur_n")).cast("int").alias("avg_session_duration"),
    )


def metrics_table(metrics: DataFrame, stored_at: dt.datetime | None = None) -> DataFrame:
    """The stored daily metrics table: metrics plus a ``created_at`` stamp."""
    stamp = timestamp_literal(stored_at) if stored_at else F.current_timestamp()
    return metrics.select(*METRIC_KEYS, "total_events", "unique_users", "avg_session_duration",
                          stamp.alias("created_at"))


def metrics_by_type(metrics: DataFrame) -> DataFrame:
    """Per event type: metric rows and mean events and users per row.

    ``avg_events_per_day`` keeps its historical name; each row is a date,
    region and device, so it is a mean per such row, not per day.
    """
    return metrics.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("metric_count"),
        F.avg(F.col("total_events").cast("double")).alias("avg_events_per_day"),
        F.avg(F.col("unique_users").cast("double")).alias("avg_unique_users"),
    )


def _metrics_rollup(metrics: DataFrame, key: str) -> DataFrame:
    return metrics.groupBy(key).agg(
        F.count(F.lit(1)).alias("metric_count"),
        F.avg(F.col("total_events").cast("double")).alias("avg_events"),
        F.avg(F.col("unique_users").cast("double")).alias("avg_users"),
    )


def metrics_by_region(metrics: DataFrame) -> DataFrame:
    """Per region (NULL a group): metric rows and mean events and users per row."""
    return _metrics_rollup(metrics, "region")


def metrics_by_device(metrics: DataFrame) -> DataFrame:
    """Per device type: metric rows and mean events and users per row."""
    return _metrics_rollup(metrics, "device_type")


def top_event_groups(metrics: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest groups; ties break on the keys ascending, NULL first."""
    order = [F.col("total_events").desc()] + [F.col(k).asc_nulls_first() for k in METRIC_KEYS]
    return metrics.orderBy(*order).limit(n).select(*METRIC_KEYS, "total_events", "unique_users")


def recent_events(anonymized_events: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Events and distinct user tokens per UTC day, type and device since ``as_of - days``.

    There is no upper bound.  On a zone partitioned by ``event_date`` the
    matching date filter prunes whole partitions.
    """
    cutoff = as_of - dt.timedelta(days=days)
    rows = anonymized_events
    if "event_date" in rows.columns:
        rows = rows.filter(F.col("event_date") >= F.lit(cutoff.date()))
    rows = rows.filter(F.col("timestamp") >= timestamp_literal(cutoff))
    per_user = rows.groupBy(
        F.date_trunc("day", "timestamp").alias("event_day"), "event_type", "device_type", "user_token"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("event_day", "event_type", "device_type").agg(
        F.sum("n").cast("bigint").alias("event_count"),
        F.count("user_token").cast("bigint").alias("unique_users"),
    )


def _type_count(kind: str) -> Column:
    return F.sum(F.when(F.col("event_type") == kind, 1).otherwise(0)).cast("int")


def product_metrics(events: DataFrame) -> DataFrame:
    """Per UTC day and product: views, cart additions, purchases, conversion, revenue, mean price.

    Money is summed in whole cents; rates and means are rounded half-up with
    integer arithmetic.  Hot products need no care: the aggregation is partial.
    """
    typed = events.select(
        utc_date(parse_iso_timestamp(F.col("timestamp"))).alias("analysis_date"),
        "product_id", "event_type",
        cents(F.col("price").try_cast("decimal(10,2)")).alias("price_cents"),
        F.col("quantity").cast("bigint").alias("quantity"),
    ).filter(F.col("product_id").isNotNull() & F.col("analysis_date").isNotNull())
    purchase = F.col("event_type") == "purchase"
    grouped = typed.groupBy("analysis_date", "product_id").agg(
        _type_count("page_view").alias("total_views"),
        _type_count("add_to_cart").alias("total_add_to_cart"),
        _type_count("purchase").alias("total_purchases"),
        F.try_sum(F.when(purchase, F.try_multiply(F.col("price_cents"), F.col("quantity")))).alias("_revenue_cents"),
        F.sum(F.when(purchase, F.col("price_cents"))).alias("_price_cents"),
        F.count(F.when(purchase, F.col("price_cents"))).alias("_price_n"),
    )
    rate_bp = rounded_ratio(F.col("total_purchases").cast("bigint") * 10_000, F.col("total_views"))
    return grouped.select(
        "analysis_date", "product_id", "total_views", "total_add_to_cart", "total_purchases",
        F.when(rate_bp <= 99_999, (rate_bp.cast("decimal(20,0)") / 100).cast("decimal(5,2)")).alias("conversion_rate"),
        (F.col("_revenue_cents").try_cast("decimal(20,0)") / 100).try_cast("decimal(12,2)").alias("total_revenue"),
        mean_to_cents(F.col("_price_cents"), F.col("_price_n")).alias("avg_price"),
    )


def token_match_rate(events: DataFrame, users: DataFrame, key: str | bytes) -> DataFrame:
    """Per UTC event date, the share of events whose token finds an anonymized user.

    Events are counted per (date, user id) first, so a hot account is one row
    per task before the join and the keyed hash runs once per (date, user);
    users contribute their distinct tokens.
    """
    per_id = event_keys(events).groupBy("event_date", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_token = per_id.select("event_date", pseudonym(F.col("user_id"), key).alias("user_token"), "n")
    known = users.select("user_token").distinct().withColumn("_known", F.lit(True))
    joined = per_token.join(known, "user_token", "left")
    return joined.groupBy("event_date").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.sum(F.when(F.col("_known"), F.col("n")).otherwise(0)).cast("bigint").alias("matched"),
    ).withColumn("match_rate", F.col("matched") / F.col("events"))


def ordered_preview(df: DataFrame, n: int, order_by: list[Column], columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in the given order, projected; a distributed top-k.

    The order should be total (end it with enough columns to break every tie)
    so that the preview is the same on every run.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.select(*columns) if columns else top


def bounded_preview(events: DataFrame, n: int = 1000,
                    columns: tuple[str, ...] = ("event_id", "user_id", "event_type", "timestamp")) -> DataFrame:
    """The first ``n`` events in a total order, the same on every run.

    Order: parsed time (NULL last), raw time text, event id, user id, type and
    session (NULL first).  Executed as a distributed top-k.
    """
    order = [parse_iso_timestamp(F.col("timestamp")).asc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ("timestamp", "event_id", "user_id", "event_type", "session_id")
    ]
    return ordered_preview(events, n, order, list(columns))


def apply_retention(events: DataFrame, as_of: dt.datetime, days: int, time_col: str = "timestamp") -> DataFrame:
    """Rows whose parsed time is at or after ``as_of - days``; no upper bound.

    Rows with a NULL or unparseable time are dropped with the old ones.
    """
    return events.filter(not_before(F.col(time_col), as_of - dt.timedelta(days=days)))


def retention_counts(events: DataFrame, as_of: dt.datetime, days: int, time_col: str = "timestamp") -> DataFrame:
    """One row with the ``kept`` and ``dropped`` rows of :func:`apply_retention`."""
    cutoff = timestamp_literal(as_of - dt.timedelta(days=days))
    kept = F.count_if(parse_iso_timestamp(F.col(time_col)) >= cutoff)
    return events.agg(kept.alias("kept"), (F.count(F.lit(1)) - kept).alias("dropped"))


def session_summary(anonymized_events: DataFrame) -> DataFrame:
    """Per anonymized session: user, device, first and last event, length, events and funnel steps.

    Events without a session digest are left out.  The aggregation is partial,
    so a session (or an account with very many sessions) never gathers in one
    task.  ``duration_seconds`` is the whole seconds between the first and the
    last event, truncated; ``converted`` is true when the session holds a
    purchase.
    """
    rows = anonymized_events.filter(F.col("session_hash").isNotNull())
    grouped = rows.groupBy("session_hash").agg(
        F.min("user_token").alias("user_token"),
        F.min("device_type").alias("device_type"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "page_view").alias("page_views"),
        F.count_if(F.col("event_type") == "add_to_cart").alias("cart_additions"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    )
    return grouped.select(
        "session_hash", "user_token", "device_type", "first_event", "last_event",
        int_div(F.unix_micros("last_event") - F.unix_micros("first_event"), F.lit(1_000_000)).alias("duration_seconds"),
        "events", "page_views", "cart_additions", "purchases", (F.col("purchases") > 0).alias("converted"),
    )


def search_terms(anonymized_events: DataFrame) -> DataFrame:
    """Searches and distinct searching users per UTC day and normalized search term.

    Terms are redacted first (e-mail addresses and phone numbers inside the
    text become placeholders), then lower-cased with surrounding whitespace
    removed and inner runs of whitespace collapsed; empty terms are left out.
    Users are counted in two aggregation stages.
    """
    searches = anonymized_events.filter(F.col("search_query").isNotNull()).select(
        F.to_date("timestamp").alias("event_date"), "user_token", "search_query")
    redacted = redact_free_text(searches, ["search_query"])
    term = F.lower(F.trim(F.regexp_replace("search_query", r"\s+", " ")))
    per_user = redacted.select("event_date", "user_token", term.alias("term")).filter(F.col("term") != "").groupBy(
        "event_date", "term", "user_token").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("event_date", "term").agg(
        F.sum("n").cast("bigint").alias("searches"), F.count("user_token").cast("bigint").alias("users"))


def monthly_activity(events: DataFrame, key: str | bytes) -> DataFrame:
    """Distinct (user_token, activity_month) pairs of the raw clickstream.

    Raw ids are reduced per month before they are tokenized, so the keyed
    hash runs once per user and month.
    """
    month = F.trunc(utc_date(parse_iso_timestamp(F.col("timestamp"))), "month")
    per_id = events.select("user_id", month.alias("activity_month")).filter(
        F.col("activity_month").isNotNull()).distinct()
    return per_id.select(pseudonym(F.col("user_id"), key).alias("user_token"), "activity_month").filter(
        F.col("user_token").isNotNull()).distinct()


def device_browser_mix(events: DataFrame, key: str | bytes) -> DataFrame:
    """Events and distinct users per UTC day, device type and browser (NULL a value).

    Events are counted per raw user id first and hashed after, and distinct
    users come from a second aggregation stage.
    """
    day = utc_date(parse_iso_timestamp(F.col("timestamp")))
    per_id = events.groupBy(day.alias("event_date"), "device_type", "browser", "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    per_token = per_id.select("event_date", "device_type", "browser",
                              pseudonym(F.col("user_id"), key).alias("user_token"), "n").groupBy(
        "event_date", "device_type", "browser", "user_token").agg(F.sum("n").alias("n"))
    return per_token.groupBy("event_date", "device_type", "browser").agg(
        F.sum("n").cast("bigint").alias("events"), F.count("user_token").cast("bigint").alias("users"))


def referrer_mix(anonymized_events: DataFrame) -> DataFrame:
    """Events, sessions and converting sessions per UTC day and referrer (NULL a value).

    Events are first reduced per (day, referrer, session); a session converts
    when it holds a purchase.  Events without a session count as events only.
    """
    per_session = anonymized_events.groupBy(
        F.to_date("timestamp").alias("event_date"), "referrer", "session_hash"
    ).agg(F.count(F.lit(1)).alias("n"), F.max((F.col("event_type") == "purchase").cast("int")).alias("bought"))
    return per_session.groupBy("event_date", "referrer").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.count("session_hash").cast("bigint").alias("sessions"),
        F.count(F.when(F.col("session_hash").isNotNull() & (F.col("bought") == 1), 1)).cast("bigint")
        .alias("converting_sessions"),
    )


def hourly_activity(events: DataFrame, key: str | bytes) -> DataFrame:
    """Events and distinct users per ISO weekday (1 = Monday) and UTC hour of day.

    Rows without a parseable time are left out; users are counted by token in
    a second aggregation stage after per-user counts.
    """
    t = parse_iso_timestamp(F.col("timestamp"))
    per_id = events.select((F.weekday(t) + 1).alias("weekday"), F.hour(t).alias("hour"), "user_id").filter(
        F.col("hour").isNotNull()).groupBy("weekday", "hour", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_token = per_id.select("weekday", "hour", pseudonym(F.col("user_id"), key).alias("user_token"), "n").groupBy(
        "weekday", "hour", "user_token").agg(F.sum("n").alias("n"))
    return per_token.groupBy("weekday", "hour").agg(
        F.sum("n").cast("bigint").alias("events"), F.count("user_token").cast("bigint").alias("users"))


def related_products(events: DataFrame) -> DataFrame:
    """Pairs of products seen in the same sessions, and how much more often than by chance.

    Rows without a session or product id are left out; repeats change nothing.
    ``product_a`` sorts before ``product_b``.  ``lift`` compares the shared
    sessions with what independent products would share.
    """
    seen = events.filter((F.col("session_id") != "") & (F.col("product_id") != "")).select(
        "session_id", "product_id").distinct()
    sessions = seen.groupBy("product_id").agg(F.count(F.lit(1)).alias("sessions"))
    total = seen.select("session_id").distinct().agg(F.count(F.lit(1)))
    first = seen.withColumnRenamed("product_id", "product_a")
    second = seen.withColumnRenamed("product_id", "product_b")
    pairs = first.join(second, "session_id").filter(F.col("product_a") < F.col("product_b")).groupBy(
        "product_a", "product_b").agg(F.count(F.lit(1)).alias("sessions_both"))
    return pairs.join(sessions.toDF("product_a", "sessions_a"), "product_a").join(
        sessions.toDF("product_b", "sessions_b"), "product_b"
    ).select(
        "product_a", "product_b", "sessions_a", "sessions_b", "sessions_both",
        (F.col("sessions_both").cast("double") * total.scalar() / (F.col("sessions_a").cast("double") * F.col("sessions_b"))).alias("lift"),
    )


def merge_visits(rows: DataFrame, gap_seconds: int = 300, within: tuple[str, ...] = ()) -> DataFrame:
    """Merge visits of a user that overlap or follow each other within the gap.

    ``rows`` are visits or parts of visits, in any order; the result is the same whatever
    was merged before.  ``within`` names further columns that merged rows have in common.
    """
    keys = ["user_token", *within]
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    until = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("session_start") - F.unix_micros(until)
    marked = rows.withColumn("_opens", F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    numbered = marked.withColumn("_visit", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_visit").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        *[F.sum(c).alias(c) for c in ("events", "page_views", "cart_additions", "purchases")]).drop("_visit")


def visits_of(feed: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Every visit in rows of ``user_token``, ``event_type`` and ``event_time``, with its number of events and funnel steps.

    A visit goes on while each event comes at most ``gap_seconds`` after the one
    before.  Events are merged within each hour first, and the few visits left
    per user and hour are merged across hours, so that an account with a large
    share of all events is spread over many tasks.
    """
    rows = feed.filter(F.col("user_token").isNotNull() & F.col("event_time").isNotNull()).select(
        "user_token", F.date_trunc("hour", "event_time").alias("_hour"),
        F.col("event_time").alias("session_start"), F.col("event_time").alias("session_end"), F.lit(1).alias("events"),
        *[F.coalesce((F.col("event_type") == kind).cast("int"), F.lit(0)).alias(name) for kind, name in
          (("page_view", "page_views"), ("add_to_cart", "cart_additions"), ("purchase", "purchases"))])
    return merge_visits(merge_visits(rows, gap_seconds, within=("_hour",)).drop("_hour"), gap_seconds)


def visit_report(visits: DataFrame) -> DataFrame:
    """Visits with their length and whether they led to a purchase."""
    return visits.select(
        "user_token", "session_start", "session_end",
        int_div(F.unix_micros("session_end") - F.unix_micros("session_start"), F.lit(1_000_000)).alias("length_seconds"),
        "events", "page_views", "cart_additions", "purchases", (F.col("purchases") > 0).alias("converted"))


def visit_summary(feed: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Length and funnel steps of every visit; see :func:`visits_of`."""
    return visit_report(visits_of(feed, gap_seconds))
