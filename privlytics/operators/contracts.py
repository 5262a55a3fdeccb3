"""Data contracts: the stored tables' constraints checked on raw exports.

A contract is a list of (rule, column, parameter) checks.  All row-level rules
are evaluated in one aggregation (``count_if`` per rule, combined map-side);
uniqueness is a separate two-stage count (rows per value, then the excess),
so a heavily repeated value never sits in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privlytics.functions.parse import parse_iso_timestamp, to_money

OCTET = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
IPV4 = rf"({OCTET}\.){{3}}{OCTET}"
H = "[0-9a-fA-F]{1,4}"


def _ipv6_pattern() -> str:
    """All written forms: eight groups, or fewer around one ``::``; the last two may be an IPv4 address."""
    forms = [rf"({H}:){{7}}{H}", rf"({H}:){{6}}{IPV4}"]
    for left in range(8):
        before = rf"{H}(:{H}){{{left - 1}}}" if left else ""
        after = []
        if left < 7:
            after.append(rf"({H}:){{0,{6 - left}}}{H}")
        if left < 6:
            after.append(rf"({H}:){{0,{5 - left}}}{IPV4}")
        forms.append(rf"{before}::({'|'.join(after)})?" if after else rf"{before}::")
    return "|".join(forms)


IPV6 = _ipv6_pattern()
INET = rf"^({IPV4}|{IPV6})\z"
UUID = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


@dataclass(frozen=True)
class Check:
    rule: str          # not_null, unique, max_length, timestamp, inet, uuid, decimal
    column: str
    limit: int | None = None


def _violation(check: Check) -> Column:
    c = F.col(check.column)
    if check.rule == "not_null":
        return c.isNull()
    if check.rule == "max_length":
        return F.coalesce(F.char_length(c) > check.limit, F.lit(False))
    if check.rule == "timestamp":
        return c.isNotNull() & parse_iso_timestamp(c).isNull()
    if check.rule == "inet":
        return c.isNotNull() & ~c.rlike(INET)
    if check.rule == "uuid":
        return c.isNotNull() & ~c.rlike(UUID)
    if check.rule == "decimal":
        return c.isNotNull() & to_money(c).isNull()
    raise ValueError(f"unknown rule {check.rule!r}")


def validate_contract(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Rows breaking each check, one row per (rule, column_name), zeros included."""
    row_checks = [ch for ch in checks if ch.rule != "unique"]
    aggs = [F.count_if(_violation(ch)).alias(f"v{i}") for i, ch in enumerate(row_checks)]
    counts = df.agg(*aggs) if aggs else None
    parts = []
    if counts is not None:
        stacked = ", ".join(f"'{ch.rule}', '{ch.column}', v{i}" for i, ch in enumerate(row_checks))
        parts.append(counts.selectExpr(f"stack({len(row_checks)}, {stacked}) as (rule, column_name, violations)"))
    for ch in checks:
        if ch.rule != "unique":
            continue
        per_value = df.groupBy(ch.column).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_value.agg(
            F.lit("unique").alias("rule"), F.lit(ch.column).alias("column_name"),
            (F.coalesce(F.sum("n"), F.lit(0)) - F.count(ch.column)).alias("violations"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", "column_name", F.col("violations").cast("bigint").alias("violations"))


def _lengths(limits: dict[str, int]) -> list[Check]:
    return [Check("max_length", c, n) for c, n in limits.items()]


# The stored user table: NOT NULL and required fields, unique id, length
# limits in characters, typed times, inet and money.
USER_CONTRACT = (
    [Check("not_null", c) for c in ("user_id", "email", "created_at", "account_status", "subscription_tier")]
    + [Check("unique", "user_id")]
    + _lengths({"user_id": 50, "email": 255, "first_name": 100, "last_name": 100, "gender": 1, "city": 100,
                "state": 50, "zip_code": 20, "phone": 50, "account_status": 20, "subscription_tier": 20})
    + [Check("timestamp", "created_at"), Check("timestamp", "last_login"), Check("inet", "ip_address"),
       Check("decimal", "lifetime_value")]
)

# The stored event table.
EVENT_CONTRACT = (
    [Check("not_null", c) for c in ("event_id", "user_id", "event_type", "timestamp")]
    + [Check("unique", "event_id")]
    + _lengths({"event_id": 50, "user_id": 50, "event_type": 50, "page_url": 500, "referrer": 500,
                "device_type": 50, "browser": 50, "search_query": 255, "product_id": 50, "video_id": 50})
    + [Check("timestamp", "timestamp"), Check("uuid", "session_id"), Check("inet", "ip_address"),
       Check("decimal", "price")]
)


def contract_with_required(base: list[Check], required_fields: list[str]) -> list[Check]:
    """Add a not_null check for every policy-required field the contract lacks."""
    have = {ch.column for ch in base if ch.rule == "not_null"}
    extra = [Check("not_null", f) for f in required_fields if f not in have]
    return extra + base if extra else base
