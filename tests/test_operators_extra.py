"""Policy methods, type dispatch, free-text redaction and approximate daily users."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from privlytics.operators import anonymize as A
from privlytics.operators import discovery as D
from privlytics.operators import events as ev
from privlytics.operators.policy import FieldRule, apply_policy
from privlytics.plans import event_reports as ER
from privlytics.plans.common import anonymized_users, tables


def test_policy_methods(spark):
    df = spark.createDataFrame([("u1", "a@x.io", "201-555-0147", 10.0, "x")],
                               "user_id string, email string, phone string, value double, note string")
    rules = [
        FieldRule("t", "user_id", "user_id", "tokenize", "LOW", True),
        FieldRule("t", "email", "email", "mask", "HIGH", True),
        FieldRule("t", "phone", None, "suppress", "HIGH", False),
        FieldRule("t", "value", None, "noise", "NONE", False),
        FieldRule("t", "note", None, None, "NONE", False),
    ]
    row = apply_policy(df, rules, "k", id_col="user_id").first()
    assert row.user_id.startswith("tok_") and len(row.user_id) == 24
    assert row.email == "a*@x.io"
    assert row.phone is None
    assert 9.5 <= row.value <= 10.5
    assert row.note == "x"
    assert apply_policy(df, rules, "k", id_col="user_id").schema["phone"].dataType.simpleString() == "string"


def test_masking_a_card_hashes_it_and_unknown_generalization_fails(spark):
    df = spark.createDataFrame([("4111111111111111", "1990-01-01")], "card string, dob string")
    out = A.anonymize_by_type(df, {"card": "credit_card"}, "k").first()
    assert len(out.card) == 64
    with pytest.raises(ValueError):
        A.anonymize_by_type(df, {"dob": "date_of_birth"}, "k", methods={"dob": "generalize"})


def test_redact_free_text(spark):
    # Made-up search texts holding an e-mail address and a phone number.
    df = spark.createDataFrame([("mail me at ria.vale@example.com please",), ("call (201) 555-0147 now",),
                                ("size 10 boots",), (None,)], "q string")
    got = [r.q for r in D.redact_free_text(df, ["q"]).collect()]
    assert got == ["mail me at [email] please", "call [phone] now", "size 10 boots", None]
    types = [r[0] for r in df.select(D.embedded_pii_types(F.col("q"))).collect()]
    assert types == [["email"], ["phone"], [], []]


def test_daily_unique_users_estimate_within_bounds(spark, sf001):
    (events,) = tables(spark, sf001, "click_events")
    users = anonymized_users(spark, sf001)
    keys = ["event_date", "event_type", "region", "device_type"]
    exact = {tuple(r[k] for k in keys): r for r in ev.daily_event_metrics(events, users, "fixture-key").collect()}
    approx = {tuple(r[k] for k in keys): r for r in ER.daily_unique_users_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    rel = []
    for k, e in exact.items():
        a = approx[k]
        assert a.total_events == e.total_events and a.avg_session_duration == e.avg_session_duration
        assert abs(a.approx_unique_users - e.unique_users) <= max(2, 0.05 * e.unique_users)
        if e.unique_users:
            rel.append(abs(a.approx_unique_users - e.unique_users) / e.unique_users)
    assert sum(rel) / len(rel) <= 0.02


def test_daily_metrics_count_every_pair(spark, odd):
    (events,) = tables(spark, odd, "click_events")
    users = anonymized_users(spark, odd)
    metrics = ev.daily_event_metrics(events, users, "fixture-key")
    total = metrics.agg(F.sum("total_events")).first()[0]
    assert total >= events.count()
    other_key = ev.daily_event_metrics(events, users, "another-key")
    assert other_key.filter(F.col("region").isNotNull()).count() == 0


def test_search_terms_match_a_brute_force(spark, odd):
    import re
    from collections import Counter, defaultdict

    from privlytics.functions.parse import parse_iso_timestamp

    (events,) = tables(spark, odd, "click_events")
    rows = events.select(F.to_date(parse_iso_timestamp(F.col("timestamp"))).alias("d"), "user_id",
                         "search_query").collect()
    tokens = {r.user_id: r.user_token for r in A.pseudonymize(events.select("user_id"), ["user_id"], "fixture-key",
                                                               {"user_id": "user_token"}).collect()}
    searches, users = Counter(), defaultdict(set)
    for r in rows:
        if r.search_query is None:
            continue
        text = re.sub(D.EMBEDDED_EMAIL, "[email]", r.search_query)
        for run in re.findall(D.EMBEDDED_PHONE, text):
            if len(re.sub("[^0-9]", "", run)) >= D.MIN_PHONE_DIGITS:
                text = text.replace(run, "[phone]")
        term = re.sub(r"[ \t\n\x0B\f\r]+", " ", text).strip(" ").lower()
        if term:
            searches[(r.d, term)] += 1
            if tokens.get(r.user_id):
                users[(r.d, term)].add(tokens[r.user_id])
    got = {(r.event_date, r.term): (r.searches, r.users) for r in ER.search_terms(spark, odd).collect()}
    assert got == {k: (n, len(users[k])) for k, n in searches.items()}


def test_results_do_not_depend_on_partitioning(spark, odd):
    from privlytics.operators import users as ua

    (events,) = tables(spark, odd, "click_events")
    users = anonymized_users(spark, odd)
    outputs = []
    for parts in (1, 13):
        m = ev.daily_event_metrics(events.repartition(parts), users.repartition(parts), "fixture-key")
        c = ua.user_cohorts(users.repartition(parts))
        outputs.append((sorted(map(repr, m.collect())), sorted(map(repr, c.collect()))))
    assert outputs[0] == outputs[1]


def test_cohort_sizes_sum_to_the_user_rows(spark, odd):
    from privlytics.operators import users as ua

    users = anonymized_users(spark, odd)
    cohorts = ua.user_cohorts(users)
    total = cohorts.agg(F.sum("total_users"), F.sum("active_users"), F.sum("total_revenue")).first()
    assert total[0] == users.count()
    assert total[1] == users.filter(F.col("account_status") == "active").count()
    assert total[2] == users.agg(F.sum("lifetime_value")).first()[0]
