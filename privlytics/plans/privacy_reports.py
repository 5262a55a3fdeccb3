"""Reports of personal-data discovery, contracts, policies, vault and formal privacy.

Each function reads the input tables of ``data_dir`` and returns a lazy
DataFrame (the vault reports write to a fresh vault in the work folder first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlytics.operators import contracts as C
from privlytics.operators import discovery as D
from privlytics.operators import privacy as P
from privlytics.operators import vault as V
from privlytics.functions.parse import parse_iso_timestamp, utc_date
from privlytics.operators.policy import apply_policy, load_policy
from privlytics.plans import duckdb_sql as q
from privlytics.plans.common import EXAMPLE_KEY, anonymized_users, tables
from privlytics.schemas import RAW_USERS
from privlytics.session import fresh_path

K = EXAMPLE_KEY
CONTACT_COLUMNS = ["email", "phone", "ip_address", "zip_code"]
EVENT_TYPES = ["page_view", "click", "search", "add_to_cart", "purchase", "login", "logout", "signup",
               "video_play", "video_complete"]


USER_COLUMNS = [(f.name, f.dataType.simpleString()) for f in RAW_USERS.fields]


def pii_scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse columns whose names suggest personal data, with the matched types."""
    (catalog,) = tables(spark, data_dir, "column_catalog")
    return D.pii_scan_catalog(catalog)


PII_SCAN_CATALOG_SQL = f"""SELECT table_name, column_name, {q.name_types('column_name')} AS pii_types
FROM (SELECT DISTINCT table_name, column_name FROM column_catalog)
WHERE len({q.name_types('column_name')}) > 0"""


def pii_tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact value of the user export with the types whose shape it matches."""
    (users,) = tables(spark, data_dir, "user_profiles")
    return D.pii_tag_values(users, CONTACT_COLUMNS)


PII_TAG_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, {q.value_types(c)} AS pii_types FROM user_profiles"
    for c in CONTACT_COLUMNS)


def pii_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name hits and value matches of every user column and type, over every row."""
    (users,) = tables(spark, data_dir, "user_profiles")
    return D.pii_profile_columns(users)


PII_PROFILE_COLUMNS_SQL = q.profile("user_profiles", USER_COLUMNS)


def pii_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user column: types found, sensitivity and whether to anonymize."""
    (users,) = tables(spark, data_dir, "user_profiles")
    return D.pii_field_report(users)


PII_FIELD_REPORT_SQL = q.field_report("user_profiles", USER_COLUMNS)


def pii_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields scanned, with personal data, and per sensitivity level."""
    (users,) = tables(spark, data_dir, "user_profiles")
    return D.pii_report_summary(D.pii_field_report(users))


PII_REPORT_SUMMARY_SQL = f"""SELECT count(*) AS total_fields, count_if(len(pii_types) > 0) AS pii_fields_detected,
 count_if(sensitivity = 'HIGH') AS high_fields, count_if(sensitivity = 'MEDIUM') AS medium_fields,
 count_if(sensitivity = 'LOW') AS low_fields, count_if(sensitivity = 'NONE') AS none_fields
FROM ({PII_FIELD_REPORT_SQL})"""


def policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected personal data beside the declared user policy, flagging unprotected columns."""
    users, policies = tables(spark, data_dir, "user_profiles", "field_policies")
    return D.policy_audit(D.pii_field_report(users), policies.filter(F.col("dataset") == "users"))


POLICY_AUDIT_SQL = f"""WITH r AS ({PII_FIELD_REPORT_SQL}),
p AS (SELECT * FROM field_policies WHERE dataset = 'users')
SELECT coalesce(r.column_name, p.field_name) AS field_name, r.pii_types AS detected_types,
 r.sensitivity AS detected_sensitivity, p.pii_type AS declared_type, p.method AS declared_method,
 p.sensitivity AS declared_sensitivity, coalesce(p.sensitivity = 'HIGH', false) AS high_declared,
 coalesce(r.requires_anonymization, false) AND p.method IS NULL AS unprotected
FROM r FULL OUTER JOIN p ON r.column_name = p.field_name"""


def validate_user_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the stored user table's constraints and of the user policy's
    required fields, per rule and column."""
    users, policies = tables(spark, data_dir, "user_profiles", "field_policies")
    required = [r.field_name for r in load_policy(policies, "users", users.columns) if r.required]
    return C.validate_contract(users, C.contract_with_required(C.USER_CONTRACT, required))


VALIDATE_USER_CONTRACT_SQL = q.contract("user_profiles", C.USER_CONTRACT)


def validate_event_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the stored event table's constraints, per rule and column."""
    (events,) = tables(spark, data_dir, "click_events")
    return C.validate_contract(events, C.EVENT_CONTRACT)


VALIDATE_EVENT_CONTRACT_SQL = q.contract("click_events", C.EVENT_CONTRACT)


def apply_user_policy(spark: SparkSession, data_dir: str, key: str | bytes = K) -> DataFrame:
    """The user export rewritten exactly as the stored user policy declares."""
    users, policies = tables(spark, data_dir, "user_profiles", "field_policies")
    return apply_policy(users, load_policy(policies, "users", users.columns), key)


APPLY_USER_POLICY_SQL = f"""SELECT {q.pseudonym('user_id', K)} AS user_id, {q.hmac_hex('email', K)} AS email,
 {q.hmac_hex('first_name', K)} AS first_name, {q.hmac_hex('last_name', K)} AS last_name,
 {q.generalize_age('age')} AS age, gender, {q.generalize_city('city')} AS city, state,
 {q.generalize_zip('zip_code')} AS zip_code, {q.mask_ip('ip_address')} AS ip_address, {q.mask_phone('phone')} AS phone,
 created_at, last_login, account_status, subscription_tier, lifetime_value, total_purchases FROM user_profiles"""


def quasi_identifier_risk(spark: SparkSession, data_dir: str, key: str | bytes = K, k: int = 5) -> DataFrame:
    """Size of every quasi-identifier group of anonymized users and whether it is below ``k``."""
    return P.quasi_identifier_groups(anonymized_users(spark, data_dir, key), P.QUASI_IDENTIFIERS, "user_token", k)


QUASI_IDENTIFIER_RISK_SQL = f"""SELECT age_bucket, gender, region, zip_prefix, count(*) AS rows,
 count(DISTINCT user_token) AS distinct_users, count(DISTINCT user_token) < 5 AS below_k
FROM ({q.anonymized_users_select(K)}) GROUP BY ALL"""


def k_anonymous_users(spark: SparkSession, data_dir: str, key: str | bytes = K, k: int = 5) -> DataFrame:
    """Anonymized users whose quasi-identifier group holds at least ``k`` people."""
    return P.enforce_k_anonymity(anonymized_users(spark, data_dir, key), P.QUASI_IDENTIFIERS, k)


K_ANONYMOUS_USERS_SQL = f"""WITH u AS ({q.anonymized_users_select(K)}),
g AS (SELECT age_bucket, gender, region, zip_prefix FROM u GROUP BY ALL HAVING count(DISTINCT user_token) >= 5)
SELECT u.* FROM u SEMI JOIN g ON u.age_bucket IS NOT DISTINCT FROM g.age_bucket
 AND u.gender IS NOT DISTINCT FROM g.gender AND u.region IS NOT DISTINCT FROM g.region
 AND u.zip_prefix IS NOT DISTINCT FROM g.zip_prefix"""


def private_counts(spark: SparkSession, data_dir: str, epsilon: float = 1.0, max_rows: int = 50,
                   seed: bytes | None = None, public_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Per-event-type clickstream counts with Laplace noise and bounded user contribution.

    Types outside ``public_types``, and events without one, are counted together.
    """
    (events,) = tables(spark, data_dir, "click_events")
    return P.private_counts(events, "event_type", list(public_types), "user_id", epsilon, max_rows, seed)


def tokenize_with_vault(spark: SparkSession, data_dir: str, vault_path: str | None = None) -> DataFrame:
    """User ids and e-mails replaced by vault tokens.

    Without ``vault_path`` the stored ``token_vault`` table is copied into a
    fresh vault in the work folder, which then receives the new tokens.
    """
    users, stored = tables(spark, data_dir, "user_profiles", "token_vault")
    if vault_path is None:
        vault_path = fresh_path(spark, "token-vault")
        V.init_vault(spark, vault_path, stored)
    fields = {"user_id": "user_id", "email": "email"}
    out = V.tokenize_with_vault(spark, users.select("user_id", "email"), fields, vault_path)
    return out.select("user_id", "user_id_token", "email", "email_token")


def free_text_pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clickstream rows per UTC day whose search text or URL holds an e-mail or phone number.

    Whole-value rules cannot see personal data inside prose; this scan finds
    it so that the free-text columns can be redacted before they leave the
    raw zone.
    """
    (events,) = tables(spark, data_dir, "click_events")
    dated = events.withColumn("event_date", utc_date(parse_iso_timestamp(F.col("timestamp"))))
    return D.free_text_pii(dated, ["search_query", "page_url"], ["event_date"])


def _embedded_sql(col: str) -> str:
    phone = (f"len(list_filter(regexp_extract_all({col}, '{D.EMBEDDED_PHONE}'), "
             f"lambda x: length(regexp_replace(x, '[^0-9]', '', 'g')) >= {D.MIN_PHONE_DIGITS})) > 0")
    return (f"list_filter(['email', 'phone'], lambda t: (t = 'email' AND coalesce(regexp_matches({col}, "
            f"'{D.EMBEDDED_EMAIL}'), false)) OR (t = 'phone' AND coalesce({phone}, false)))")


FREE_TEXT_PII_SCAN_SQL = f"""WITH e AS (SELECT CAST({q.parse_ts('timestamp')} AS DATE) AS event_date, search_query,
 page_url FROM click_events),
l AS (SELECT event_date, 'search_query' AS column_name, unnest({_embedded_sql('search_query')}) AS pii_type FROM e
 UNION ALL SELECT event_date, 'page_url', unnest({_embedded_sql('page_url')}) FROM e)
SELECT event_date, column_name, pii_type, count(*) AS rows FROM l GROUP BY ALL"""


def vault_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens stored per UTC day and field in the token vault."""
    (vault,) = tables(spark, data_dir, "token_vault")
    return V.vault_growth(vault)


VAULT_GROWTH_SQL = """SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, field, count(*) AS tokens
FROM token_vault GROUP BY ALL"""


def k_anonymity_search_job(spark: SparkSession, data_dir: str, k: int = 5, limit: float = 0.05) -> DataFrame:
    """Generalization levels of users' age, ZIP code, city and gender, and which suffice for k-anonymity."""
    (users,) = tables(spark, data_dir, "user_profiles")
    return P.k_anonymity_search(users, k, limit)


K_ANONYMITY_SEARCH_JOB_SQL = f"""WITH x AS (SELECT user_id, al, zl, cl, gl,
  CASE al WHEN 0 THEN CAST(age AS VARCHAR) WHEN 1 THEN {q.generalize_age('age')} END AS a,
  CASE zl WHEN 0 THEN nullif(zip_code, '') WHEN 1 THEN {q.generalize_zip('zip_code')} END AS z,
  CASE cl WHEN 0 THEN nullif(city, '') WHEN 1 THEN {q.generalize_city('city')} END AS c,
  CASE gl WHEN 0 THEN nullif(gender, '') END AS g
  FROM user_profiles, range(3) ta(al), range(3) tz(zl), range(3) tc(cl), range(2) tg(gl)),
n AS (SELECT al, zl, cl, gl, a, z, c, g, count(DISTINCT user_id) AS people, count(*) AS r FROM x GROUP BY ALL),
s AS (SELECT al, zl, cl, gl, count(*) AS groups, min(people) AS smallest, coalesce(sum(r) FILTER (WHERE people < 5), 0) AS below,
  coalesce(sum(r) FILTER (WHERE people < 5), 0) <= 0.05 * sum(r) AS ok FROM n GROUP BY ALL)
SELECT al AS age_level, zl AS zip_level, cl AS city_level, gl AS gender_level, groups, smallest AS smallest_group,
 below AS rows_below_k, ok AS sufficient, ok AND NOT EXISTS (SELECT 1 FROM s o WHERE o.ok AND o.al <= s.al AND o.zl <= s.zl
  AND o.cl <= s.cl AND o.gl <= s.gl AND o.al + o.zl + o.cl + o.gl < s.al + s.zl + s.cl + s.gl) AS minimal
FROM s"""
