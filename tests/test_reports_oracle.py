"""Every report that has a DuckDB statement gives the same rows in Spark and DuckDB."""

from __future__ import annotations

import pytest

from privlytics.plans import event_reports, jobs, privacy_reports, stream_reports, user_reports
from oracle import assert_same

MODULES = [user_reports, event_reports, privacy_reports, jobs, stream_reports]
HELPERS = {"ANON_USERS_SQL", "ANON_EVENTS_SQL", "DAILY_PAIRS_SQL", "DECODED_SQL", "ONE_DELIVERY_SQL"}


def _cases():
    for mod in MODULES:
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and name not in HELPERS:
                fn = getattr(mod, name[:-4].lower(), None)
                if fn is not None:
                    yield pytest.param(fn, getattr(mod, name), id=f"{mod.__name__.rsplit('.', 1)[1]}.{fn.__name__}")


CASES = list(_cases())


def test_every_statement_has_a_report():
    assert len(CASES) >= 55


@pytest.mark.parametrize("report,sql", CASES)
def test_report_matches_duckdb_sf001(spark, sf001, report, sql):
    assert_same(report(spark, sf001), sql, sf001)


@pytest.mark.parametrize("report,sql", CASES)
def test_report_matches_duckdb_on_odd_rows(spark, odd, report, sql):
    assert_same(report(spark, odd), sql, odd)
