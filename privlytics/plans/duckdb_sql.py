"""The same rules written as DuckDB SQL, to state reports independently of Spark.

The reports' tests run these statements in DuckDB over the same Parquet
tables (registered as views under their table names) and compare the rows with
Spark's.  Each builder returns an SQL expression over an input expression.
"""

from __future__ import annotations

from privlytics.functions import pii_rules as R
from privlytics.functions.crypto import hmac_pads
from privlytics.functions.text import AGE_BUCKETS, CITY_REGIONS, OTHER_REGION, YOUNGEST_BUCKET
from privlytics.operators.contracts import INET, UUID

ISO_TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def blank(expr: str) -> str:
    return f"nullif({expr}, '')"


def hmac_hex(expr: str, key: str | bytes) -> str:
    ipad, opad = hmac_pads(key)
    value = blank(expr)
    return (f"CASE WHEN {value} IS NULL THEN NULL ELSE sha256(unhex('{opad.hex()}') || "
            f"unhex(sha256(unhex('{ipad.hex()}') || encode({value})))) END")


def pseudonym(expr: str, key: str | bytes) -> str:
    return f"('tok_' || substr({hmac_hex(expr, key)}, 1, 20))"


def parse_ts(expr: str) -> str:
    """ISO text to a naive UTC timestamp, NULL for anything else."""
    with_zone = f"CASE WHEN regexp_matches({expr}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {expr} ELSE {expr} || 'Z' END"
    return (f"CASE WHEN regexp_full_match({expr}, '{ISO_TIMESTAMP_RE}') "
            f"THEN timezone('UTC', try_cast({with_zone} AS TIMESTAMPTZ)) END")


def money(expr: str) -> str:
    return f"try_cast({expr} AS DECIMAL(10,2))"


def to_int(expr: str) -> str:
    return f"try_cast({expr} AS INTEGER)"


def mask_email(expr: str) -> str:
    v = blank(expr)
    at = f"strpos({v}, '@')"
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN {at} = 0 THEN {v} WHEN {at} = 1 THEN '*' || {v} "
            f"ELSE substr({v}, 1, 1) || repeat('*', greatest(1, {at} - 2)) || substr({v}, {at}) END")


def _digits(expr: str) -> str:
    return f"regexp_replace({expr}, '[^0-9]', '', 'g')"


def mask_phone(expr: str) -> str:
    v = blank(expr)
    d = _digits(v)
    return f"CASE WHEN {v} IS NULL THEN NULL WHEN length({d}) >= 4 THEN '***-***-' || right({d}, 4) ELSE '***' END"


def mask_ip(expr: str) -> str:
    v = blank(expr)
    return (f"CASE WHEN len(string_split({v}, '.')) = 4 "
            f"THEN array_to_string(string_split({v}, '.')[1:3], '.') || '.0' ELSE {v} END")


def generalize_zip(expr: str) -> str:
    v = blank(expr)
    d = _digits(v)
    return f"CASE WHEN {v} IS NULL THEN NULL WHEN length({d}) >= 3 THEN left({d}, 3) || '**' ELSE '***' END"


def generalize_city(expr: str) -> str:
    v = blank(expr)
    arms = " ".join(
        f"WHEN {v} IN ({', '.join(repr(c) for c in cities)}) THEN '{region}'" for region, cities in CITY_REGIONS.items()
    )
    return f"CASE WHEN {v} IS NULL THEN NULL {arms} ELSE '{OTHER_REGION}' END"


def generalize_age(expr: str) -> str:
    arms = " ".join(f"WHEN {expr} >= {low} THEN '{label}'" for label, low in reversed(AGE_BUCKETS))
    return f"CASE WHEN {expr} IS NULL THEN NULL {arms} ELSE '{YOUNGEST_BUCKET}' END"


def anonymized_users_select(key: str | bytes, source: str = "user_profiles", keep: tuple[str, ...] = ()) -> str:
    """SELECT producing the 17 anonymized user columns from raw user rows."""
    kept = "".join(f"{k}, " for k in keep)
    return f"""SELECT {kept}
  {pseudonym('user_id', key)} AS user_token,
  {hmac_hex('email', key)} AS email_hash,
  {hmac_hex('first_name', key)} AS first_name_hash,
  {hmac_hex('last_name', key)} AS last_name_hash,
  {generalize_age('age')} AS age_bucket,
  gender,
  {generalize_city('city')} AS region,
  state,
  {generalize_zip('zip_code')} AS zip_prefix,
  {mask_ip('ip_address')} AS ip_subnet,
  {mask_phone('phone')} AS phone_suffix,
  {parse_ts('created_at')} AS created_at,
  {parse_ts('last_login')} AS last_login,
  account_status,
  subscription_tier,
  {money('lifetime_value')} AS lifetime_value,
  {to_int('total_purchases')} AS total_purchases
FROM {source}"""


# --- detection rules ---------------------------------------------------------------


def name_types(expr: str) -> str:
    """Sorted list of the types whose keywords occur in the lower-cased name."""
    arms = []
    for t in sorted(R.NAME_KEYWORDS):
        hit = " OR ".join(f"contains(lower({expr}), '{kw}')" for kw in R.NAME_KEYWORDS[t])
        arms.append(f"CASE WHEN {hit} THEN '{t}' END")
    return f"list_filter([{', '.join(arms)}], lambda x: x IS NOT NULL)"


def value_hit(expr: str, pii_type: str) -> str:
    stripped = f"regexp_replace({expr}, '{R.ASCII_EDGE_SPACE}', '', 'g')"
    return f"coalesce(regexp_matches({stripped}, '{R.VALUE_PATTERNS[pii_type]}'), false)"


def value_types(expr: str) -> str:
    arms = [f"CASE WHEN {value_hit(expr, t)} THEN '{t}' END" for t in sorted(R.VALUE_PATTERNS)]
    return f"list_filter([{', '.join(arms)}], lambda x: x IS NOT NULL)"


def as_text(expr: str, data_type: str) -> str:
    if data_type in ("double", "float"):
        plain = f"regexp_replace(CAST(CAST({expr} AS DECIMAL(38,10)) AS VARCHAR), '0+$', '')"
        return f"CASE WHEN {plain} LIKE '%.' THEN {plain} || '0' ELSE {plain} END"
    return f"CAST({expr} AS VARCHAR)"


def profile(table: str, columns: list[tuple[str, str]]) -> str:
    """Per (column, type): name hit and value matches, rows with either kept."""
    counts, parts = [], []
    for i, (name, dtype) in enumerate(columns):
        text = as_text(name, dtype)
        for t in sorted(R.NAME_KEYWORDS):
            matches = f"count_if({value_hit(text, t)})" if t in R.VALUE_PATTERNS else "0"
            counts.append(f"CAST({matches} AS BIGINT) AS c_{i}_{t}")
            parts.append(f"SELECT '{name}' AS column_name, '{t}' AS pii_type, "
                         f"list_contains({name_types(repr(name))}, '{t}') AS name_hit, c_{i}_{t} AS value_matches FROM c")
    return (f"WITH c AS (SELECT {', '.join(counts)} FROM {table}) "
            f"SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE name_hit OR value_matches > 0")


def field_report(table: str, columns: list[tuple[str, str]]) -> str:
    names = ", ".join(f"('{n}')" for n, _ in columns)
    levels = []
    for level in R.LEVELS[:-1]:
        members = ", ".join(f"'{t}'" for t, lv in R.TYPE_LEVELS.items() if lv == level)
        levels.append(f"WHEN list_has_any(pii_types, [{members}]) THEN '{level}'")
    return f"""WITH p AS (SELECT * FROM ({profile(table, columns)})),
f AS (SELECT column_name, list_sort(list(DISTINCT pii_type)) AS found FROM p GROUP BY column_name),
r AS (SELECT n.column_name, coalesce(f.found, []::VARCHAR[]) AS pii_types
      FROM (VALUES {names}) n(column_name) LEFT JOIN f USING (column_name))
SELECT column_name, pii_types, CASE {' '.join(levels)} ELSE 'NONE' END AS sensitivity,
 CASE {' '.join(levels)} ELSE 'NONE' END IN ('HIGH', 'MEDIUM') AS requires_anonymization FROM r"""


def check_predicate(rule: str, col: str, limit: int | None) -> str:
    if rule == "not_null":
        return f"{col} IS NULL"
    if rule == "max_length":
        return f"coalesce(length({col}) > {limit}, false)"
    if rule == "timestamp":
        return f"{col} IS NOT NULL AND ({parse_ts(col)}) IS NULL"
    if rule == "inet":
        return f"{col} IS NOT NULL AND NOT regexp_matches({col}, '{INET}')"
    if rule == "uuid":
        return f"{col} IS NOT NULL AND NOT regexp_matches({col}, '{UUID}')"
    if rule == "decimal":
        return f"{col} IS NOT NULL AND {money(col)} IS NULL"
    raise ValueError(rule)


def contract(table: str, checks) -> str:
    parts = []
    for ch in checks:
        if ch.rule == "unique":
            count = f"count(*) - count(DISTINCT {ch.column})"
        else:
            count = f"count_if({check_predicate(ch.rule, ch.column, ch.limit)})"
        parts.append(f"SELECT '{ch.rule}' AS rule, '{ch.column}' AS column_name, CAST({count} AS BIGINT) AS violations "
                     f"FROM {table}")
    return " UNION ALL ".join(parts)


# --- broker messages -----------------------------------------------------------------


def message_text() -> str:
    return "try(decode(value))"


def member_text(j: str, name: str) -> str:
    return f"json_extract_string({j}, '$.{name}')"


def member_int(j: str, name: str) -> str:
    return (f"CASE WHEN json_type({j}, '$.{name}') IN ('UBIGINT', 'BIGINT') "
            f"THEN try_cast(json_extract({j}, '$.{name}') AS INTEGER) END")


def member_double(j: str, name: str) -> str:
    return (f"CASE WHEN json_type({j}, '$.{name}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract({j}, '$.{name}') AS DOUBLE) END")


def decoded_messages(table: str = "event_messages") -> str:
    """Every message of event_messages decoded, with an is_object flag.

    ``j`` is the message text when it is one JSON object and NULL otherwise, so
    every member of a non-object message is NULL.
    """
    j = "j"
    strings = ["event_id", "user_id", "event_type", "timestamp", "page_url", "device_type", "browser", "ip_address",
               "search_query", "product_id"]
    cols = ", ".join(f"{member_text(j, n)} AS {n}" for n in strings)
    return f"""SELECT kafka_partition, kafka_offset, timezone('UTC', broker_time) AS broker_time, {cols},
 {member_int(j, 'quantity')} AS quantity, {member_double(j, 'price')} AS price,
 {member_text(j, 'video_id')} AS video_id, {member_int(j, 'duration_seconds')} AS duration_seconds,
 {parse_ts(member_text(j, 'timestamp'))} AS event_time, j IS NOT NULL AS is_object
FROM (SELECT *, CASE WHEN json_valid(v) THEN (CASE WHEN json_type(v) = 'OBJECT' THEN v END) END AS j
      FROM (SELECT *, {message_text()} AS v FROM {table}))"""
