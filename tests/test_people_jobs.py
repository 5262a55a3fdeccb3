"""Erasure, access, key rotation and reversible tokens: their laws, stopped runs and repetitions."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from privlytics.operators import vault as V
from privlytics.plans import people_jobs as J
from privlytics.schemas import RAW_EVENTS, RAW_USERS
from privlytics.session import fresh_path
from privlytics.sources.tables import read_table


def rows(df) -> Counter:
    return Counter(repr(tuple(r)) for r in df.collect())


class Stopped(RuntimeError):
    pass


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_results_equal_the_statements(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(J.erase_users_job(spark, data_dir), J.ERASE_USERS_JOB_SQL, data_dir)
    assert_same(J.rotate_token_key_job(spark, data_dir), J.ROTATE_TOKEN_KEY_JOB_SQL, data_dir)


def test_an_email_of_two_people(spark):
    # Made-up people: a and b share an e-mail, c asks too but has nothing stored, d stays.
    users = spark.createDataFrame([{"user_id": u, "email": e} for u, e in [("a", "x@example.com"), ("b", "x@example.com"), ("a", ""), ("d", None)]], RAW_USERS)
    events = spark.createDataFrame([{"user_id": u} for u in ["a", "a", "A", "d", None]], RAW_EVENTS)
    vault = spark.createDataFrame([("email", "x@example.com", "t1", None), ("default", "a", "t2", None), ("email", "d", "t3", None)], J.V.TOKEN_VAULT)
    people = J.P.requested_people(spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("",), (None,)], "user_id string"))
    got = {r.user_token: tuple(r)[1:] for r in J.P.erasure_receipts(people, users, events, vault, "k").collect()}
    token = {r.u: r.t for r in spark.createDataFrame([("a",), ("b",), ("c",)], "u string").select("u", J.pseudonym(F.col("u"), "k").alias("t")).collect()}
    assert got == {token["a"]: (2, 2, 2), token["b"]: (1, 0, 1), token["c"]: (0, 0, 0)}


def test_an_export_gives_back_the_stored_rows(spark, odd):
    export = J.subject_access_job(spark, odd)
    found = export.collect()
    asked = {r.user_id for r in read_table(spark, odd, "user_arrivals").collect() if r.user_id}

    def plain(row):
        # Times are written with six digits and a zone.
        return {k: v.strftime("%Y-%m-%dT%H:%M:%S.%fZ") if isinstance(v, dt.datetime) else v for k, v in row.asDict().items() if v is not None}

    for name in ("user_profiles", "click_events"):
        want = Counter(json.dumps(plain(r), sort_keys=True) for r in read_table(spark, odd, name).collect() if r.user_id in asked)
        assert want and Counter(json.dumps(json.loads(r.record), sort_keys=True) for r in found if r.table_name == name) == want
        assert all(json.loads(r.record)["user_id"] == r.user_id for r in found if r.table_name == name)

    def sender(value):
        try:
            message = json.loads(value)
        except ValueError:
            return None
        return message.get("user_id") if isinstance(message, dict) else None

    sent = Counter(bytes(r.value).decode() for r in read_table(spark, odd, "event_messages").collect() if sender(bytes(r.value)) in asked)
    assert sent and Counter(r.record for r in found if r.table_name == "event_messages") == sent

    emails = {(r.user_id, r.email) for r in read_table(spark, odd, "user_profiles").collect() if r.user_id in asked and r.email}
    known = Counter((u, json.dumps(plain(r), sort_keys=True)) for r in read_table(spark, odd, "token_vault").collect()
                    for u, v in emails | {(u, u) for u in asked} if v == r.original_value)
    assert known and Counter((r.user_id, json.dumps(json.loads(r.record), sort_keys=True)) for r in found if r.table_name == "token_vault") == known

    person = found[0].user_id
    target = fresh_path(spark, "handed-over")
    J.hand_over(export, person, target)
    assert Counter((r.table_name, r.value) for r in spark.read.text(target).collect()) == Counter((r.table_name, r.record) for r in found if r.user_id == person)


def test_an_overtaken_writer_gives_no_second_token(spark, monkeypatch):
    root = fresh_path(spark, "fenced-vault")
    V.init_vault(spark, root)
    values = spark.createDataFrame([("user_id", f"u{i}") for i in range(20)], "field string, original_value string")
    store, others = V.store_rows, []

    def pause(fresh, vault_path, buckets=None):
        """The first writer stands still before it stores its rows, and another one takes its lock and finishes."""
        monkeypatch.setattr(V, "store_rows", store)
        lock, fs = V.hadoop_path(spark, f"{root}/{V.LOCK_NAME}")
        fs.setTimes(lock, 1_000_000, -1)
        others.extend(V.resolve_tokens(spark, values.where("original_value != 'u0'"), root)[0].collect())
        return store(fresh, vault_path, buckets)

    monkeypatch.setattr(V, "store_rows", pause)
    tokens, added = V.resolve_tokens(spark, values, root)
    mine = {r.original_value: r.token for r in tokens.collect()}
    assert added == 1 and len(mine) == 20 and len(others) == 19
    assert all(mine[r.original_value] == r.token for r in others)
    assert {r.original_value: r.token for r in V.read_vault(spark, root).collect()} == mine
    V.compact_vault(spark, root)
    assert {r.original_value: r.token for r in V.read_vault(spark, root).collect()} == mine


def test_looking_up_a_batch_leaves_the_vault_in_place(spark):
    root = fresh_path(spark, "bucketed-vault")
    seed = spark.range(1000).select(F.lit("user_id").alias("field"), F.concat(F.lit("u"), "id").alias("original_value"),
                                    F.concat(F.lit("t"), "id").alias("token"), F.current_timestamp().alias("created_at"))
    V.init_vault(spark, root, seed)
    V.add_missing_tokens(spark, spark.createDataFrame([("user_id", "new")], "field string, original_value string"), root)
    values = spark.createDataFrame([("user_id", "u5"), ("user_id", "new")], "field string, original_value string")
    known = V.read_vault(spark, root)
    assert known.count() == 1001
    joined = values.hint("merge").join(known, V.KEY, "left")
    assert joined.where("token is not null").count() == 2
    plan = joined._jdf.queryExecution().sparkPlan().toString(), joined._jdf.queryExecution().executedPlan().toString()
    assert plan[1].split("Final Plan")[-1].split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1


def sorts_for_joins(spark, df, capsys) -> int:
    """How many joins of ``df`` sort both sides, when no side is small enough to be sent to all tasks."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "Join" in plan
    return plan.count("SortMergeJoin")


def test_renewing_tokens_does_not_sort_the_events_of_a_frequent_user(spark, capsys):
    events = spark.range(1000).select(J.pseudonym(F.lit("u1"), "old").alias("user_token"), "id")
    users = spark.createDataFrame([("u1",), ("u1",), ("u2",), ("",), (None,)], "user_id string")
    renewed = J.renew_tokens(events, users, "old", "new")
    assert sorts_for_joins(spark, renewed, capsys) == 0
    (new,) = spark.range(1).select(J.pseudonym(F.lit("u1"), "new")).first()
    assert rows(renewed) == Counter(repr((new, i)) for i in range(1000))


def test_looking_up_tokens_does_not_sort_the_rows_of_a_frequent_value(spark, capsys):
    events = spark.range(1000).select(F.lit("u1").alias("user_id"), "id")
    tokens = spark.createDataFrame([("user_id", "u1", "t1"), ("user_id", "u2", "t2"), ("email", "u1", "t3")],
                                   "field string, original_value string, token string")
    found = V.lookup_tokens(events, {"user_id": "user_id"}, tokens)
    assert sorts_for_joins(spark, found, capsys) == 0
    assert rows(found) == Counter(repr(("u1", i, "t1")) for i in range(1000))
