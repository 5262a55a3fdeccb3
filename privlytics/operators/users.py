"""User analytics over anonymized user rows: cohorts, roll-ups, summaries.

Inputs are anonymized user rows (see
:func:`privlytics.operators.anonymize.anonymize_users`); repeated rows count.
Every aggregate is a ``groupBy`` with partial (map-side) aggregation, so the
shuffle carries at most one row per group and task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from privlytics.functions.numeric import cents, int_div, mean_to_cents
from privlytics.functions.parse import timestamp_literal
from privlytics.session import fresh_path

COHORT_KEYS = ["cohort_month", "region", "age_bucket", "gender", "subscription_tier"]
ACTIVE = "active"
MICROS_PER_DAY = 86_400_000_000


def user_cohorts(users: DataFrame) -> DataFrame:
    """Monthly signup cohorts by region, age bucket, gender and tier.

    ``cohort_month`` is the first day of the UTC month of ``created_at``; NULL
    is a group value in every key.  Means are exact means of the non-NULL
    values rounded half-up to cents; ``total_revenue`` sums lifetime values.
    """
    ltv = F.col("lifetime_value")
    purchases = F.col("total_purchases")
    return (
        users.withColumn("cohort_month", F.trunc(F.to_date("created_at"), "month"))
        .groupBy(*COHORT_KEYS)
        .agg(
            F.count(F.lit(1)).alias("total_users"),
            F.sum(F.when(F.col("account_status") == ACTIVE, 1).otherwise(0)).cast("bigint").alias("active_users"),
            F.sum(cents(ltv)).alias("_ltv_cents"),
            F.count(ltv).alias("_ltv_n"),
            F.sum(purchases.cast("bigint") * 100).alias("_purchase_cents"),
            F.count(purchases).alias("_purchase_n"),
            F.sum(ltv).try_cast("decimal(12,2)").alias("total_revenue"),
            F.min("created_at").alias("first_user"),
            F.max("created_at").alias("last_user"),
        )
        .select(
            *COHORT_KEYS, "total_users", "active_users",
            mean_to_cents(F.col("_ltv_cents"), F.col("_ltv_n")).alias("avg_lifetime_value"),
            mean_to_cents(F.col("_purchase_cents"), F.col("_purchase_n")).alias("avg_purchases"),
            "total_revenue", "first_user", "last_user",
        )
    )


def cohort_table(cohorts: DataFrame, stored_at: dt.datetime | None = None) -> DataFrame:
    """The stored form of the cohorts: int counts, no revenue or first/last signup,
    and a ``created_at`` stamp of the time the table is stored."""
    stamp = timestamp_literal(stored_at) if stored_at else F.current_timestamp()
    return cohorts.select(
        *COHORT_KEYS,
        F.col("total_users").cast("int").alias("total_users"),
        F.col("active_users").cast("int").alias("active_users"),
        "avg_lifetime_value", "avg_purchases",
        stamp.alias("created_at"),
    )


def _cohort_rollup(cohorts: DataFrame, key: str, with_purchases: bool = False) -> DataFrame:
    aggs = [
        F.sum("total_users").cast("bigint").alias("total_users"),
        F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
        F.avg(F.col("avg_lifetime_value").cast("double")).alias("avg_ltv"),
    ]
    if with_purchases:
        aggs.append(F.avg(F.col("avg_purchases").cast("double")).alias("avg_purchases"))
    return cohorts.groupBy(key).agg(*aggs)


def cohorts_by_region(cohorts: DataFrame) -> DataFrame:
    """Users and revenue per region, and the unweighted mean of cohort means."""
    return _cohort_rollup(cohorts, "region")


def cohorts_by_age(cohorts: DataFrame) -> DataFrame:
    """Users and revenue per age bucket, and the unweighted mean of cohort means."""
    return _cohort_rollup(cohorts, "age_bucket")


def cohorts_by_tier(cohorts: DataFrame) -> DataFrame:
    """Users and revenue per tier, and unweighted means of cohort value and purchase means."""
    return _cohort_rollup(cohorts, "subscription_tier", with_purchases=True)


def top_cohorts(cohorts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue cohorts; ties break on every cohort key, NULL first.

    Gender is not shown but still splits cohorts.  Runs as a distributed top-k
    (each task keeps its best ``n``), never a full sort.
    """
    order = [F.col("total_revenue").desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in COHORT_KEYS]
    return cohorts.orderBy(*order).limit(n).select(
        "cohort_month", "region", "age_bucket", "subscription_tier", "total_users", "total_revenue"
    )


def users_by(users: DataFrame, column: str) -> DataFrame:
    """Number of rows per value of ``column``; NULL is a group.  ``users`` are rows or their :func:`user_counts`."""
    if "count" in users.columns:
        return users.groupBy(column).agg(F.sum("count").alias("count"))
    return users.groupBy(column).count()


def user_counts(users: DataFrame) -> DataFrame:
    """Number of rows per region, age bucket and tier, from which :func:`users_by` of each follows."""
    return users.groupBy("region", "age_bucket", "subscription_tier").count()


def subscription_metrics(users: DataFrame) -> DataFrame:
    """Active users per tier and region: count, true per-row means and revenue."""
    return (
        users.filter(F.col("account_status") == ACTIVE)
        .groupBy("subscription_tier", "region")
        .agg(
            F.count(F.lit(1)).alias("user_count"),
            F.avg(F.col("lifetime_value").cast("double")).alias("avg_ltv"),
            F.avg(F.col("total_purchases").cast("double")).alias("avg_purchases"),
            F.sum("lifetime_value").cast("decimal(20,2)").alias("total_revenue"),
        )
    )


def whole_days_between(start: F.Column, end: F.Column) -> F.Column:
    """Elapsed time divided by 24 hours, truncated toward zero."""
    return int_div(F.unix_micros(end) - F.unix_micros(start), F.lit(MICROS_PER_DAY))


def active_user_overview(users: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Active users with their buckets, value, account age and days since last login."""
    ref = timestamp_literal(as_of)
    return users.filter(F.col("account_status") == ACTIVE).select(
        "user_token", "age_bucket", "gender", "region", "state", "account_status", "subscription_tier",
        "lifetime_value", "total_purchases",
        whole_days_between(F.col("created_at"), ref).alias("account_age_days"),
        whole_days_between(F.col("last_login"), ref).alias("days_since_login"),
    )


def duplicate_tokens(users: DataFrame) -> DataFrame:
    """User tokens that occur on more than one row, with their row counts."""
    return users.groupBy("user_token").count().filter(F.col("count") > 1)


# --- summaries ------------------------------------------------------------

QUANTILES = (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))


def _long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value) pairs of the listed numeric columns, NULLs dropped."""
    pairs = ", ".join(f"'{c}', cast(`{c}` as double)" for c in cols)
    return df.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, value)").filter(F.col("value").isNotNull())


def _with_all_columns(stats: DataFrame, cols: list[str]) -> DataFrame:
    """Keep one row per requested column, with NULL statistics when it has no values."""
    spark = stats.sparkSession
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(F.broadcast(stats), "column_name", "left")
    return out.select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "stddev", "min", "q25", "q50", "q75", "max",
    )


def numeric_summary_approx(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, extremes and approximate quartiles.

    Quartiles come from ``percentile_approx`` (a bounded sketch per column), so
    their rank error is at most ``count / accuracy``.
    """
    long = _long_values(df, cols)
    probs = [p for _, p in QUANTILES]
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile_approx("value", probs, accuracy).alias("_q"),
    )
    stats = stats.select("*", *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(QUANTILES)]).drop("_q")
    return _with_all_columns(stats, cols)


def exact_quantiles(counts: DataFrame, probs: list[tuple[str, float]], edges: DataFrame) -> DataFrame:
    """Exact lower quantiles per ``column_name`` without gathering a column in one task.

    ``counts`` holds each distinct value of a column once, with its number of rows ``n``.
    For each p the result is the smallest value v with at least p * count
    values <= v.  ``edges`` holds, per column, ascending values that split the distinct
    ones into ranges.  Only the per-range totals (one row per range) are combined
    globally, and the ranked scan runs inside each range in parallel.
    Returns (column_name, name, value).
    """
    ranged = counts.join(F.broadcast(edges), "column_name").withColumn(
        "bucket", F.size(F.filter("edges", lambda e: e < F.col("value")))
    ).drop("edges")
    per_bucket = ranged.groupBy("column_name", "bucket").agg(F.sum("n").alias("bucket_n"))
    w_prefix = Window.partitionBy("column_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "column_name", "bucket",
        F.coalesce(F.sum("bucket_n").over(w_prefix), F.lit(0)).alias("before"),
        F.sum("bucket_n").over(Window.partitionBy("column_name")).alias("total"),
    )
    w_in = Window.partitionBy("column_name", "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.join(F.broadcast(offsets), ["column_name", "bucket"]).select(
        "column_name", "value", "total",
        (F.col("before") + F.sum("n").over(w_in) - F.col("n")).alias("rank_lo"),
        (F.col("before") + F.sum("n").over(w_in)).alias("rank_hi"),
    )
    # The wanted rank is ceil(p * total); the value whose rank range holds it is
    # the quantile.  Each value keeps only the quantile names it answers.
    wanted = F.array(*[
        F.struct(F.lit(name).alias("name"), F.greatest(F.lit(1), F.ceil(F.lit(p) * F.col("total"))).alias("target"))
        for name, p in probs
    ])
    answered = F.filter(wanted, lambda t: (F.col("rank_lo") < t["target"]) & (t["target"] <= F.col("rank_hi")))
    return ranked.select("column_name", "value", F.explode(answered).alias("hit")).select(
        "column_name", F.col("hit.name").alias("name"), "value"
    )


def numeric_summary(df: DataFrame, cols: list[str], ranges: int = 256) -> DataFrame:
    """Exact count, mean, sample deviation, extremes and lower quartiles per column.

    The input is read once, to store how often each value of each column occurs.  The
    moments, ``ranges - 1`` boundaries between the distinct values, and the exact
    quartiles, ranked range by range (see :func:`exact_quantiles`), follow from that table.
    """
    folder = fresh_path(df.sparkSession, "value-counts")
    _long_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).write.parquet(folder)
    counts = df.sparkSession.read.parquet(folder)
    cuts = [i / ranges for i in range(1, ranges)]
    moments = counts.groupBy("column_name").agg(
        F.sum("n").alias("count"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.percentile_approx("value", cuts, 1000).alias("edges"),
    )
    # One row per column on the broadcast sides.
    squares = F.sum(F.pow(F.col("value") - F.col("mean"), 2) * F.col("n"))
    spread = counts.join(F.broadcast(moments.select("column_name", "mean", "count")), "column_name").groupBy("column_name").agg(
        F.when(F.first("count") > 1, F.sqrt(squares / F.greatest(F.first("count") - 1, F.lit(1)))).alias("stddev"))
    quantiles = exact_quantiles(counts, list(QUANTILES), moments.select("column_name", "edges"))
    wide = quantiles.groupBy("column_name").pivot("name", [n for n, _ in QUANTILES]).agg(F.first("value"))
    stats = moments.drop("edges").join(spread, "column_name", "left").join(wide, "column_name", "left")
    return _with_all_columns(stats, cols)


def cohort_retention(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Share of each monthly signup cohort active in each later month.

    ``users`` are anonymized user rows; ``activity`` holds (user_token,
    activity_month) pairs.  A token counts in every cohort its rows fall in.
    Both sides are reduced to distinct pairs before the join, so a very active
    account is one row per month.
    """
    members = users.select(F.trunc(F.to_date("created_at"), "month").alias("cohort_month"), "user_token").filter(
        F.col("cohort_month").isNotNull() & F.col("user_token").isNotNull()).distinct()
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = members.join(activity.distinct(), "user_token").filter(
        F.col("activity_month") >= F.col("cohort_month")
    ).groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_users"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since_signup"),
        F.col("cohort_users").cast("bigint").alias("cohort_users"),
        F.col("active_users").cast("bigint").alias("active_users"),
        (F.col("active_users") / F.col("cohort_users")).alias("retention_rate"),
    )


def pool_small_cohorts(users: DataFrame, k: int = 5) -> tuple[DataFrame, int]:
    """Signup cohorts of at least ``k`` people each, and the number of rows withheld.

    Cohorts with fewer people are pooled and grouped again without the last key, and so
    on down to one group of all that is left; if that is too small, its rows are withheld.
    ``columns_kept`` tells how many keys a cohort has; the others are NULL.  A mean over
    fewer than ``k`` people with a value is NULL.

    Rows are summed per person first.  Each step then only reads what the one before left
    over, so an extreme cohort costs no more than others.
    """
    spark, folder = users.sparkSession, fresh_path(users.sparkSession, "safe-cohorts")
    ltv, purchases = F.col("lifetime_value"), F.col("total_purchases")
    sums = ["rows", "active", "ltv_cents", "ltv_n", "purchase_cents", "purchase_n"]
    left = users.withColumn("cohort_month", F.trunc(F.to_date("created_at"), "month")).groupBy(*COHORT_KEYS, "user_token").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("account_status") == ACTIVE).alias("active"),
        F.sum(cents(ltv)).alias("ltv_cents"), F.count(ltv).alias("ltv_n"),
        F.sum(purchases.cast("bigint") * 100).alias("purchase_cents"), F.count(purchases).alias("purchase_n"))
    types = {f.name: f.dataType for f in left.schema.fields}
    released = []
    for kept in range(len(COHORT_KEYS), -1, -1):
        left.write.parquet(f"{folder}/left-{kept}")
        left = spark.read.parquet(f"{folder}/left-{kept}")
        keys = COHORT_KEYS[:kept]
        people = left.groupBy(*keys, "user_token").agg(*[F.sum(c).alias(c) for c in sums])
        with_token = F.col("user_token").isNotNull()
        groups = people.groupBy(*keys).agg(
            F.count("user_token").alias("people"), F.count_if(with_token & (F.col("ltv_n") > 0)).alias("ltv_people"),
            F.count_if(with_token & (F.col("purchase_n") > 0)).alias("purchase_people"), *[F.sum(c).alias(c) for c in sums])
        groups.write.parquet(f"{folder}/groups-{kept}")
        groups = spark.read.parquet(f"{folder}/groups-{kept}")

        def mean(name: str) -> F.Column:
            return F.when(F.col(f"{name}_people") >= k, mean_to_cents(F.col(f"{name}_cents"), F.col(f"{name}_n")))

        released.append(groups.where(F.col("people") >= k).select(
            F.lit(kept).alias("columns_kept"), *[F.col(c) if c in keys else F.lit(None).cast(types[c]).alias(c) for c in COHORT_KEYS],
            F.col("rows").cast("int").alias("total_users"), F.col("active").cast("int").alias("active_users"),
            mean("ltv").alias("avg_lifetime_value"), mean("purchase").alias("avg_purchases")))
        small = groups.where(F.col("people") < k).select(F.struct(F.lit(0), *keys).alias("_group"))
        left = left.withColumn("_own", F.struct(F.lit(0), *keys)).join(small, F.col("_own") == F.col("_group"), "left_semi").drop("_own")
    withheld = left.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    return reduce(DataFrame.unionByName, released), int(withheld)
