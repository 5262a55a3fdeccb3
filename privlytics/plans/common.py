"""Shared settings of the packaged reports over a folder of input tables.

Each report is a function ``(spark, data_dir, ...) -> DataFrame`` that reads
the input tables of ``data_dir`` and returns its result lazily.  Parameters
default to the values of the packaged examples; production runs pass their
own key and reference time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from privlytics.operators.anonymize import anonymize_users
from privlytics.session import prepare_session
from privlytics.sources.tables import read_table

# HMAC key of the packaged examples, so that their output is reproducible.
# Real runs pass a secret key of their own.
EXAMPLE_KEY = "fixture-key"
# Reference time of the packaged examples (the exports end in March 2024).
EXAMPLE_AS_OF = dt.datetime(2024, 3, 31, 0, 0, 0)
SUMMARY_COLUMNS = ["lifetime_value", "total_purchases"]


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables with their declared schemas."""
    prepare_session(spark)
    return [read_table(spark, data_dir, n) for n in names]


def anonymized_users(spark: SparkSession, data_dir: str, key: str | bytes = EXAMPLE_KEY) -> DataFrame:
    """The anonymized form of every ``user_profiles`` row."""
    (users,) = tables(spark, data_dir, "user_profiles")
    return anonymize_users(users, key)
