"""Reports over the user export: typing, column anonymization and user analytics.

Each function reads the input tables of ``data_dir`` and returns a lazy
DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL over
the raw tables; the tests compare both.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlytics.operators import anonymize as anon
from privlytics.operators import users as ua
from privlytics.operators.events import monthly_activity
from privlytics.plans import duckdb_sql as q
from privlytics.plans.common import EXAMPLE_AS_OF, EXAMPLE_KEY, SUMMARY_COLUMNS, anonymized_users, tables

K = EXAMPLE_KEY
ANON_USERS_SQL = q.anonymized_users_select(K)


def conform_user_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user export with declared types; bad values become NULL, no row is dropped."""
    (users,) = tables(spark, data_dir, "user_profiles")
    return anon.conform_user_types(users)


CONFORM_USER_TYPES_SQL = f"""SELECT user_id, email, first_name, last_name, {q.to_int('age')} AS age, gender, city, state,
 zip_code, ip_address, phone, {q.parse_ts('created_at')} AS created_at, {q.parse_ts('last_login')} AS last_login,
 account_status, subscription_tier, {q.money('lifetime_value')} AS lifetime_value,
 {q.to_int('total_purchases')} AS total_purchases FROM user_profiles"""


def hash_columns(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """E-mail and names beside their keyed digests."""
    (users,) = tables(spark, data_dir, "user_profiles")
    cols = ["email", "first_name", "last_name"]
    return anon.hash_columns(users.select(*cols), cols, key, suffix="_hash")


HASH_COLUMNS_SQL = f"""SELECT email, {q.hmac_hex('email', K)} AS email_hash, first_name,
 {q.hmac_hex('first_name', K)} AS first_name_hash, last_name, {q.hmac_hex('last_name', K)} AS last_name_hash
 FROM user_profiles"""


def mask_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail addresses beside their masked form (first character and domain kept)."""
    (users,) = tables(spark, data_dir, "user_profiles")
    return anon.mask_email(users.select("email"), ["email"], {"email": "email_masked"})


MASK_EMAILS_SQL = f"SELECT email, {q.mask_email('email')} AS email_masked FROM user_profiles"


def mask_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phone numbers beside their last four digits."""
    (users,) = tables(spark, data_dir, "user_profiles")
    return anon.mask_phone(users.select("phone"), ["phone"], {"phone": "phone_suffix"})


MASK_PHONES_SQL = f"SELECT phone, {q.mask_phone('phone')} AS phone_suffix FROM user_profiles"


def mask_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """IP addresses beside their subnet (last IPv4 part zeroed)."""
    (users,) = tables(spark, data_dir, "user_profiles")
    return anon.mask_ip(users.select("ip_address"), ["ip_address"], {"ip_address": "ip_subnet"})


MASK_IPS_SQL = f"SELECT ip_address, {q.mask_ip('ip_address')} AS ip_subnet FROM user_profiles"


def generalize_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP codes beside their three-digit prefix."""
    (users,) = tables(spark, data_dir, "user_profiles")
    return anon.generalize_zip(users.select("zip_code"), ["zip_code"], {"zip_code": "zip_prefix"})


GENERALIZE_ZIPS_SQL = f"SELECT zip_code, {q.generalize_zip('zip_code')} AS zip_prefix FROM user_profiles"


def generalize_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities beside their region."""
    (users,) = tables(spark, data_dir, "user_profiles")
    return anon.generalize_city(users.select("city"), ["city"], {"city": "region"})


GENERALIZE_CITIES_SQL = f"SELECT city, {q.generalize_city('city')} AS region FROM user_profiles"


def generalize_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages beside their age bucket."""
    (users,) = tables(spark, data_dir, "user_profiles")
    return anon.generalize_age(users.select("age"), ["age"], {"age": "age_bucket"})


GENERALIZE_AGES_SQL = f"SELECT age, {q.generalize_age('age')} AS age_bucket FROM user_profiles"


def suppress_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user export with e-mail, phone and IP suppressed (NULL, same types)."""
    (users,) = tables(spark, data_dir, "user_profiles")
    return anon.suppress_columns(users, ["email", "phone", "ip_address"])


SUPPRESS_COLUMNS_SQL = """SELECT user_id, CAST(NULL AS VARCHAR) AS email, first_name, last_name, age, gender, city, state,
 zip_code, CAST(NULL AS VARCHAR) AS ip_address, CAST(NULL AS VARCHAR) AS phone, created_at, last_login, account_status,
 subscription_tier, lifetime_value, total_purchases FROM user_profiles"""


# Types of the user columns for type-driven anonymization; ssn is absent from
# the export and is skipped.
USER_COLUMN_TYPES = {
    "user_id": "user_id", "email": "email", "first_name": "name", "last_name": "name", "city": "address",
    "zip_code": "zip_code", "ip_address": "ip_address", "phone": "phone", "ssn": "ssn",
}


def anonymize_by_type(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """The user export with columns anonymized by the default method of their type."""
    (users,) = tables(spark, data_dir, "user_profiles")
    return anon.anonymize_by_type(users, USER_COLUMN_TYPES, key)


ANONYMIZE_BY_TYPE_SQL = f"""SELECT {q.pseudonym('user_id', K)} AS user_id, {q.hmac_hex('email', K)} AS email,
 {q.hmac_hex('first_name', K)} AS first_name, {q.hmac_hex('last_name', K)} AS last_name, age, gender,
 {q.generalize_city('city')} AS city, state, {q.generalize_zip('zip_code')} AS zip_code,
 {q.mask_ip('ip_address')} AS ip_address, {q.mask_phone('phone')} AS phone, created_at, last_login, account_status,
 subscription_tier, lifetime_value, total_purchases FROM user_profiles"""


def add_noise(spark: SparkSession, data_dir: str, key: str | bytes = K, fraction: float = 0.05) -> DataFrame:
    """Lifetime values beside a bounded, repeatable perturbation of them."""
    (users,) = tables(spark, data_dir, "user_profiles")
    return anon.add_noise(users.select("user_id", "lifetime_value"), ["lifetime_value"], "user_id", key,
                          fraction, suffix="_noisy")


def encrypt_columns(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """E-mail and phone encrypted under a secret key, and decrypted back.

    Without ``key`` a fresh random 32-byte key is drawn for the run.
    """
    key = key or secrets.token_bytes(32)
    (users,) = tables(spark, data_dir, "user_profiles")
    enc = anon.encrypt_columns(users.select("user_id", "email", "phone"), ["email", "phone"], key)
    dec = anon.decrypt_columns(
        enc.select("user_id", "email_encrypted", "phone_encrypted",
                   F.col("email_encrypted").alias("email_decrypted"),
                   F.col("phone_encrypted").alias("phone_decrypted")),
        ["email_decrypted", "phone_decrypted"], key,
    )
    return dec


# --- analytics over anonymized users ----------------------------------------


def user_cohorts(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Monthly signup cohorts of anonymized users with counts, means, revenue and first/last signup."""
    return ua.user_cohorts(anonymized_users(spark, data_dir, key))


def _cents_mean_sql(expr: str) -> str:
    """Exact half-up mean to cents of a two-place value in DuckDB."""
    s = f"sum(CAST(round({expr} * 100) AS HUGEINT))"
    n = f"count({expr})"
    return (f"CAST(CASE WHEN {n} = 0 THEN NULL ELSE sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) END "
            f"AS DECIMAL(20,0)) / 100")


USER_COHORTS_SQL = f"""WITH u AS ({ANON_USERS_SQL})
SELECT CAST(date_trunc('month', created_at) AS DATE) AS cohort_month, region, age_bucket, gender, subscription_tier,
 count(*) AS total_users, CAST(sum(CASE WHEN account_status = 'active' THEN 1 ELSE 0 END) AS BIGINT) AS active_users,
 CAST({_cents_mean_sql('lifetime_value')} AS DECIMAL(10,2)) AS avg_lifetime_value,
 CAST({_cents_mean_sql('total_purchases')} AS DECIMAL(10,2)) AS avg_purchases,
 CAST(sum(lifetime_value) AS DECIMAL(12,2)) AS total_revenue, min(created_at) AS first_user,
 max(created_at) AS last_user
FROM u GROUP BY ALL"""


def cohorts_by_region(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Cohorts rolled up by region."""
    return ua.cohorts_by_region(user_cohorts(spark, data_dir, key))


def cohorts_by_age(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Cohorts rolled up by age bucket."""
    return ua.cohorts_by_age(user_cohorts(spark, data_dir, key))


def cohorts_by_tier(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Cohorts rolled up by subscription tier."""
    return ua.cohorts_by_tier(user_cohorts(spark, data_dir, key))


def _cohort_rollup_sql(key_col: str, purchases: bool = False) -> str:
    extra = ", avg(CAST(avg_purchases AS DOUBLE)) AS avg_purchases" if purchases else ""
    return f"""WITH c AS ({USER_COHORTS_SQL})
SELECT {key_col}, CAST(sum(total_users) AS BIGINT) AS total_users, CAST(sum(total_revenue) AS DECIMAL(22,2))
 AS total_revenue, avg(CAST(avg_lifetime_value AS DOUBLE)) AS avg_ltv{extra} FROM c GROUP BY {key_col}"""


COHORTS_BY_REGION_SQL = _cohort_rollup_sql("region")
COHORTS_BY_AGE_SQL = _cohort_rollup_sql("age_bucket")
COHORTS_BY_TIER_SQL = _cohort_rollup_sql("subscription_tier", purchases=True)


def top_cohorts(spark: SparkSession, data_dir: str, key: str | bytes = K, n: int = 10) -> DataFrame:
    """The highest-revenue cohorts."""
    return ua.top_cohorts(user_cohorts(spark, data_dir, key), n)


TOP_COHORTS_SQL = f"""WITH c AS ({USER_COHORTS_SQL})
SELECT cohort_month, region, age_bucket, subscription_tier, total_users, total_revenue FROM c
ORDER BY total_revenue DESC NULLS LAST, cohort_month ASC NULLS FIRST, region ASC NULLS FIRST,
 age_bucket ASC NULLS FIRST, gender ASC NULLS FIRST, subscription_tier ASC NULLS FIRST LIMIT 10"""


def users_by_region(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Anonymized user rows per region."""
    return ua.users_by(anonymized_users(spark, data_dir, key), "region")


def users_by_age(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Anonymized user rows per age bucket."""
    return ua.users_by(anonymized_users(spark, data_dir, key), "age_bucket")


def users_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """User rows per subscription tier."""
    (users,) = tables(spark, data_dir, "user_profiles")
    return ua.users_by(users, "subscription_tier")


USERS_BY_REGION_SQL = f"SELECT region, count(*) AS count FROM ({ANON_USERS_SQL}) GROUP BY region"
USERS_BY_AGE_SQL = f"SELECT age_bucket, count(*) AS count FROM ({ANON_USERS_SQL}) GROUP BY age_bucket"
USERS_BY_TIER_SQL = "SELECT subscription_tier, count(*) AS count FROM user_profiles GROUP BY subscription_tier"


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary of lifetime value and purchase count (typed as declared)."""
    (users,) = tables(spark, data_dir, "user_profiles")
    return ua.numeric_summary(anon.conform_user_types(users), SUMMARY_COLUMNS)


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`numeric_summary` with sketch-based quartiles."""
    (users,) = tables(spark, data_dir, "user_profiles")
    return ua.numeric_summary_approx(anon.conform_user_types(users), SUMMARY_COLUMNS)


def _summary_sql(column: str, expr: str) -> str:
    return f"""SELECT '{column}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev,
 min(v) AS min, quantile_disc(v, 0.25) AS q25, quantile_disc(v, 0.5) AS q50, quantile_disc(v, 0.75) AS q75,
 max(v) AS max FROM (SELECT CAST({expr} AS DOUBLE) AS v FROM user_profiles)"""


NUMERIC_SUMMARY_SQL = (_summary_sql("lifetime_value", q.money("lifetime_value")) + "\nUNION ALL\n"
                       + _summary_sql("total_purchases", q.to_int("total_purchases")))


def subscription_metrics(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Active users per tier and region: count, mean value and purchases, revenue."""
    return ua.subscription_metrics(anonymized_users(spark, data_dir, key))


SUBSCRIPTION_METRICS_SQL = f"""SELECT subscription_tier, region, count(*) AS user_count,
 avg(CAST(lifetime_value AS DOUBLE)) AS avg_ltv, avg(CAST(total_purchases AS DOUBLE)) AS avg_purchases,
 CAST(sum(lifetime_value) AS DECIMAL(20,2)) AS total_revenue
FROM ({ANON_USERS_SQL}) WHERE account_status = 'active' GROUP BY subscription_tier, region"""


def active_user_overview(spark: SparkSession, data_dir: str, key: str | bytes = K,
                         as_of: dt.datetime = EXAMPLE_AS_OF) -> DataFrame:
    """Active anonymized users with buckets, value, account age and days since last login."""
    return ua.active_user_overview(anonymized_users(spark, data_dir, key), as_of)


def _whole_days_sql(col: str) -> str:
    micros = f"(epoch_us(TIMESTAMP '2024-03-31 00:00:00') - epoch_us({col}))"
    return f"CAST(trunc({micros} / 86400000000.0) AS BIGINT)"


ACTIVE_USER_OVERVIEW_SQL = f"""SELECT user_token, age_bucket, gender, region, state, account_status, subscription_tier,
 lifetime_value, total_purchases, {_whole_days_sql('created_at')} AS account_age_days,
 {_whole_days_sql('last_login')} AS days_since_login
FROM ({ANON_USERS_SQL}) WHERE account_status = 'active'"""


def cohort_retention(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """Share of each monthly signup cohort active in the clickstream in each later month."""
    (events,) = tables(spark, data_dir, "click_events")
    return ua.cohort_retention(anonymized_users(spark, data_dir, key), monthly_activity(events, key))


COHORT_RETENTION_SQL = f"""WITH m AS (SELECT DISTINCT CAST(date_trunc('month', created_at) AS DATE) AS cohort_month,
  user_token FROM ({ANON_USERS_SQL}) WHERE created_at IS NOT NULL AND user_token IS NOT NULL),
s AS (SELECT cohort_month, count(*) AS cohort_users FROM m GROUP BY cohort_month),
a AS (SELECT DISTINCT {q.pseudonym('user_id', K)} AS user_token,
  CAST(date_trunc('month', {q.parse_ts('timestamp')}) AS DATE) AS activity_month FROM click_events),
j AS (SELECT m.cohort_month, a.activity_month, count(*) AS active_users FROM m JOIN a USING (user_token)
  WHERE a.activity_month IS NOT NULL AND a.activity_month >= m.cohort_month GROUP BY ALL)
SELECT j.cohort_month, j.activity_month, CAST(datediff('month', j.cohort_month, j.activity_month) AS INTEGER)
  AS months_since_signup, s.cohort_users, j.active_users, j.active_users / s.cohort_users AS retention_rate
FROM j JOIN s USING (cohort_month)"""
