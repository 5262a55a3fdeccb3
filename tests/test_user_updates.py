"""Updates of stored users and safe cohorts against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from privlytics.operators.loads import row_versions
from privlytics.operators.users import COHORT_KEYS, pool_small_cohorts
from privlytics.plans import jobs
from privlytics.plans.common import anonymized_users
from privlytics.operators.anonymize import anonymize_users
from privlytics.session import fresh_path
from privlytics.sources.tables import read_table


def plain_versions(stored, arriving):
    """(row, order, replaced_by) of every stored row and new version; ``arriving`` are (order, row) and a row's first value its key."""
    by_key, last, new = defaultdict(list), {}, defaultdict(list)
    for row in stored:
        by_key[row[0]].append(row)
    for order, row in sorted(arriving, key=lambda x: x[0]):
        if row[0] is None:
            continue
        same = row == last[row[0]] if row[0] in last else row in by_key[row[0]]
        last[row[0]] = row
        if not same:
            new[row[0]].append((order, row))
    out = [(row, None, new[row[0]][0][0] if new.get(row[0]) else None) for row in stored]
    for versions in new.values():
        out += [(row, order, after) for (order, row), after in zip(versions, [o for o, _ in versions[1:]] + [None])]
    return Counter(map(repr, out))


def test_versions_of_made_up_rows(spark):
    stored = [("a", 1), ("a", None), ("a", 1), ("b", 2), (None, 3), ("c", 4)]
    arriving = [(1, ("a", None)), (2, ("a", None)), (3, ("a", 5)), (4, ("b", 3)), (5, ("b", 3)), (6, ("b", 2)), (7, (None, 9)), (8, ("d", None)), (9, ("c", 4))]
    got = row_versions(spark.createDataFrame(stored, "k string, v int"),
                       spark.createDataFrame([(o, *r) for o, r in arriving], "o long, k string, v int"), "k", "o")
    assert Counter(repr(((r.k, r.v), r.o, r.replaced_by)) for r in got.collect()) == plain_versions(stored, arriving)


@pytest.mark.parametrize("k", [2, 5, 10_000])
def test_small_cohorts_are_pooled(spark, odd, k):
    users = anonymized_users(spark, odd)
    left = [r.asDict() | {"cohort_month": r.created_at and r.created_at.date().replace(day=1)} for r in users.collect()]

    def mean(rows, column):
        found = [r for r in rows if r[column] is not None]
        if len({r["user_token"] for r in found} - {None}) < k:
            return None
        return (sum(Decimal(r[column]) for r in found) / len(found)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    want = Counter()
    for kept in range(5, -1, -1):
        groups = defaultdict(list)
        for r in left:
            groups[tuple(r[c] for c in COHORT_KEYS[:kept])].append(r)
        left = []
        for key, rows in groups.items():
            if len({r["user_token"] for r in rows} - {None}) < k:
                left += rows
                continue
            want[(kept, *key, *[None] * (5 - kept), len(rows), sum(r["account_status"] == "active" for r in rows),
                  mean(rows, "lifetime_value"), mean(rows, "total_purchases"))] += 1
    cohorts, withheld = pool_small_cohorts(users, k)
    assert Counter(map(tuple, cohorts.collect())) == want and withheld == len(left)


def test_safe_cohorts_have_reports(spark, odd):
    target = fresh_path(spark, "safe")
    cohorts = jobs.safe_cohorts_job(spark, odd, target=target)
    released = spark.read.parquet(f"{target}_reports/users_released").groupBy().sum("users").first()[0]
    withheld = spark.read.parquet(f"{target}_reports/row_counts").first().row_count
    assert released == cohorts.groupBy().sum("total_users").first()[0] and released + withheld == read_table(spark, odd, "user_profiles").count()
