"""Accounts that share contacts form groups, whatever order or repetition their rows have."""

from __future__ import annotations

import pytest

from oracle import assert_same
from privlytics.operators.people import linked_accounts
from privlytics.plans import people_jobs as J
from privlytics.session import fresh_path

COLUMNS = "user_id string, email string, phone string"


def groups(spark, rows) -> dict:
    return {r["user_id"]: (r["group_id"], r["accounts"]) for r in linked_accounts(spark.createDataFrame(rows, COLUMNS)).collect()}


def test_contacts_of_made_up_accounts(spark):
    rows = [
        ("d", " Ann@x.org", None), ("c", "ann@X.org  ", "+1 (555) 010-0001 x77"), ("b", None, "555.010.0001"),  # through c
        ("e", "@x.org", "010-0001"), ("f", " @x.org", "010-0001"), ("g", "n/a", "n/a x5550100001"), ("h", "", ""),  # no contacts
        ("i", "\u00c4@x.org", None), ("j", "\u00e4@x.org", None),  # only A-Z are folded
        ("k", "k1@x.org", None), ("k", "l@x.org", None), ("l", "l@x.org", None),  # by any row of an account
    ]
    want = {u: ("b", 3) for u in "bcd"} | {u: ("k", 2) for u in "kl"} | {u: (u, 1) for u in "efghij"}
    assert groups(spark, rows) == want
    assert groups(spark, rows[::-1] + rows) == want


def test_a_long_chain_and_a_contact_of_many_accounts(spark):
    chain = [(f"u{i:03d}", f"{i // 2}@x.org", f"{(i + 1) // 2:010d}") for i in range(200)]  # made up: each shares one with the next
    many = [(f"v{i:03d}", "all@x.org", None) for i in range(500)]
    got = groups(spark, chain + many)
    assert {got[u] for u, *_ in chain} == {("u000", 200)}
    assert {got[u] for u, *_ in many} == {("v000", 500)}


def test_no_accounts(spark):
    assert groups(spark, []) == {}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_groups_equal_the_statement(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    root = fresh_path(spark, "zones")
    stored = J.linked_accounts_job(spark, data_dir, root)
    assert_same(stored, J.LINKED_ACCOUNTS_JOB_SQL, data_dir)
    sizes = spark.read.parquet(f"{root}/raw/linked_accounts_reports/group_sizes").collect()
    assert sum(r["accounts"] * r["groups"] for r in sizes) == stored.count()
