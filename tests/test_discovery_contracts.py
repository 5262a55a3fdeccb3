"""Personal-data discovery and data contracts on rows built here (odd ones included)."""

from __future__ import annotations

from pyspark.sql import functions as F

from privlytics.operators import contracts as C
from privlytics.operators import discovery as D
from privlytics.plans import privacy_reports as PR
from privlytics.schemas import RAW_EVENTS, RAW_USERS


def test_catalog_names_by_substring(spark):
    rows = [("s.t_1", "zipper_size"), ("s.t_1", "Email"), ("s.t_1", " ssn "), ("s.t_1", "amount"),
            ("s.t_2", "e‑mail"), ("s.t_2", "Date_Of_Birth"), ("s.t_2", "cell_no"), ("s.t_1", "Email"),
            ("s.t_3", "STRASSE"), ("s.t_3", "customer_id")]
    df = spark.createDataFrame([(t, c, "string", True, None) for t, c in rows],
                               "table_name string, column_name string, data_type string, is_nullable boolean, "
                               "column_comment string")
    got = {(r.table_name, r.column_name): r.pii_types for r in D.pii_scan_catalog(df).collect()}
    assert got == {
        ("s.t_1", "zipper_size"): ["ip_address", "zip_code"],
        ("s.t_1", "Email"): ["email"],
        ("s.t_1", " ssn "): ["ssn"],
        ("s.t_2", "e‑mail"): ["email"],
        ("s.t_2", "Date_Of_Birth"): ["date_of_birth"],
        ("s.t_2", "cell_no"): ["phone"],
        ("s.t_3", "customer_id"): ["user_id"],
    }


def test_value_tags(spark):
    # Made-up contact values, card and social security numbers shaped like real ones.
    df = spark.createDataFrame(
        [("test@example.com", "555-123-4567", "192.168.1.1", "12345"),
         (" 172.16.10.20 ", "n/a", "fd00::1", "02134-1000"),
         (None, "", "4111 1111-1111 1111", "123-45-6789")],
        "email string, phone string, ip_address string, zip_code string")
    got = [(r.column_name, r.value, r.pii_types) for r in
           D.pii_tag_values(df, ["email", "phone", "ip_address", "zip_code"]).collect()]
    assert got == [
        ("email", "test@example.com", ["email"]), ("phone", "555-123-4567", ["phone"]),
        ("ip_address", "192.168.1.1", ["ip_address", "phone"]), ("zip_code", "12345", ["zip_code"]),
        ("email", " 172.16.10.20 ", ["ip_address", "phone"]), ("phone", "n/a", []),
        ("ip_address", "fd00::1", []), ("zip_code", "02134-1000", ["phone", "ssn", "zip_code"]),
        ("email", None, []), ("phone", "", []),
        ("ip_address", "4111 1111-1111 1111", ["credit_card", "phone"]), ("zip_code", "123-45-6789", ["phone", "ssn"]),
    ]


def test_profile_report_and_summary(spark, sf001):
    profile = {(r.column_name, r.pii_type): (r.name_hit, r.value_matches)
               for r in PR.pii_profile_columns(spark, sf001).collect()}
    assert profile[("zip_code", "ip_address")][0] is True
    assert profile[("zip_code", "zip_code")][0] is True and profile[("zip_code", "zip_code")][1] > 0
    assert profile[("zip_code", "phone")] == (False, profile[("zip_code", "phone")][1])
    assert profile[("zip_code", "phone")][1] > 0
    report = {r.column_name: r for r in PR.pii_field_report(spark, sf001).collect()}
    assert len(report) == 17
    assert report["email"].sensitivity == "MEDIUM" and report["email"].requires_anonymization
    assert report["age"].pii_types == [] and report["age"].sensitivity == "NONE"
    summary = PR.pii_report_summary(spark, sf001).first()
    assert summary.total_fields == 17
    assert summary.high_fields + summary.medium_fields + summary.low_fields + summary.none_fields == 17
    assert summary.pii_fields_detected == sum(1 for r in report.values() if r.pii_types)


def test_policy_audit_flags_state(spark, sf001):
    audit = {r.field_name: r for r in PR.policy_audit(spark, sf001).collect()}
    assert audit["state"].unprotected and audit["state"].declared_method is None
    assert audit["email"].high_declared and not audit["email"].unprotected


def test_user_contract_counts_each_rule(spark):
    # Made-up user rows, each breaking some of the stored table's constraints.
    rows = [
        ("user_1", "a@x.io", "F", "2024-01-01T00:00:00", "10.0.0.1", 1.0, "active"),
        ("user_1", None, "FF", "2024-02-30T00:00:00", "300.1.1.1", 1e9, "active"),
        ("u" * 51, "", "M", None, "fd00:bb:c8::64", None, "x" * 21),
        ("user_3", "b@x.io", None, "unknown", "1.2.3", None, "active"),
    ]
    base = spark.createDataFrame(rows, "user_id string, email string, gender string, created_at string, "
                                       "ip_address string, lifetime_value double, account_status string")
    df = base.select(*[(F.col(f.name) if f.name in base.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in RAW_USERS.fields])
    got = {(r.rule, r.column_name): r.violations for r in C.validate_contract(df, C.USER_CONTRACT).collect()}
    assert len(got) == 21
    assert got[("not_null", "email")] == 1
    assert got[("not_null", "created_at")] == 1
    assert got[("unique", "user_id")] == 1
    assert got[("max_length", "user_id")] == 1
    assert got[("max_length", "gender")] == 1
    assert got[("max_length", "account_status")] == 1
    assert got[("timestamp", "created_at")] == 2
    assert got[("inet", "ip_address")] == 2
    assert got[("decimal", "lifetime_value")] == 1
    assert got[("not_null", "subscription_tier")] == 4


def test_event_contract_rules(spark):
    rows = [("evt_1", "u", "click", "2024-03-01T00:00:00", "0b6cf983-ba06-4b16-a3f9-1234567890AB"),
            ("evt_1", "u", None, "bad", "not-a-uuid"), ("evt_2", None, "x", None, None)]
    base = spark.createDataFrame(rows, "event_id string, user_id string, event_type string, timestamp string, "
                                       "session_id string")
    df = base.select(*[(F.col(f.name) if f.name in base.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in RAW_EVENTS.fields])
    got = {(r.rule, r.column_name): r.violations for r in C.validate_contract(df, C.EVENT_CONTRACT).collect()}
    assert len(got) == 19
    assert got[("unique", "event_id")] == 1
    assert got[("uuid", "session_id")] == 1
    assert got[("timestamp", "timestamp")] == 1
    assert got[("not_null", "timestamp")] == 1
    assert got[("not_null", "user_id")] == 1
    assert got[("not_null", "event_type")] == 1
