"""Fixed vectors and properties of the Column rules."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import hmac

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from privlytics.functions import crypto, parse, text
from privlytics.functions.numeric import mean_to_cents, rounded_ratio


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def apply(spark, rule, values, type_="string"):
    df = one_column(spark, values, type_)
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


def test_hmac_matches_rfc4231_case_2(spark):
    got = apply(spark, lambda c: crypto.hmac_sha256_hex(c, "Jefe"), ["what do ya want for nothing?"])
    assert got == ["5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"]


def test_pseudonym_vector_and_blank(spark):
    got = apply(spark, lambda c: crypto.pseudonym(c, "Jefe"), ["what do ya want for nothing?", None, ""])
    assert got == ["tok_5bdcc146bf60754e6a04", None, None]


@settings(max_examples=25, deadline=None)
@given(key=st.binary(min_size=1, max_size=150), value=st.text(min_size=1, max_size=40))
def test_hmac_equals_python_hmac(spark, key, value):
    want = hmac.new(key, value.encode("utf-8"), hashlib.sha256).hexdigest()
    assert apply(spark, lambda c: crypto.hmac_sha256_hex(c, key), [value]) == [want]


def test_hmac_is_exact_text(spark):
    got = apply(spark, lambda c: crypto.hmac_sha256_hex(c, "k"), ["A@x.io", "a@x.io", " a@x.io"])
    assert len(set(got)) == 3


def test_mask_email_examples(spark):
    values = ["ria.vale@example.com", "a@x.io", "ab@x.io", "@x.io", "plain", None, "", "zoë@x.io"]
    assert apply(spark, text.mask_email, values) == [
        "r*******@example.com", "a*@x.io", "a*@x.io", "*@x.io", "plain", None, None, "z**@x.io"]


def test_mask_phone_examples(spark):
    values = ["201-555-0147", "201-555-0147x89", "123", "n/a", None, ""]
    assert apply(spark, text.mask_phone, values) == ["***-***-0147", "***-***-4789", "***", "***", None, None]


def test_mask_ip_examples(spark):
    values = ["10.20.30.40", "a.b.c.d", "1.2.3", "fd00:1::2", "1.2.3.", None, ""]
    assert apply(spark, text.mask_ip, values) == ["10.20.30.0", "a.b.c.0", "1.2.3", "fd00:1::2", "1.2.3.0", None, None]


def test_generalize_zip_examples(spark):
    values = ["73301", "02134-1000", "12 345", "12", "ABCDE", None, ""]
    assert apply(spark, text.generalize_zip, values) == ["733**", "021**", "123**", "***", "***", None, None]


def test_generalize_city_examples(spark):
    values = ["Chicago", "New York", "Phoenix", "San Francisco", "boston", "Boston ", "Miami", None, ""]
    assert apply(spark, text.generalize_city, values) == [
        "Midwest", "Northeast", "Southwest", "West", "Other", "Other", "Other", None, None]


def test_generalize_age_examples(spark):
    values = [41, 17, -1, 0, 18, 24, 25, 64, 65, 120, 999, None]
    assert apply(spark, text.generalize_age, values, "bigint") == [
        "35-44", "0-17", "0-17", "0-17", "18-24", "18-24", "25-34", "55-64", "65+", "65+", "65+", None]


def test_parse_iso_timestamp(spark):
    values = ["2024-03-02T00:06:07.435084", "2024-03-02 00:06:07", "2024-03-02T00:06:07Z",
              "2024-03-02T00:06:07.1+02:00", "2024-03-02T00:06:07-05:30", "2024-02-30T10:00:00",
              "0000-00-00 00:00:00", "unknown", "", None, "2024-03-02T00:06:07.1234567", "2024-03-02T24:00:00"]
    got = apply(spark, parse.parse_iso_timestamp, values)
    assert got == [
        dt.datetime(2024, 3, 2, 0, 6, 7, 435084), dt.datetime(2024, 3, 2, 0, 6, 7), dt.datetime(2024, 3, 2, 0, 6, 7),
        dt.datetime(2024, 3, 1, 22, 6, 7, 100000), dt.datetime(2024, 3, 2, 5, 36, 7), None, None, None, None, None,
        None, None]


def test_parse_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = one_column(spark, ["2024-03-02T00:06:07"])
        micros = df.select(F.unix_micros(parse.parse_iso_timestamp(F.col("v")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2024, 3, 2, 0, 6, 7, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_money_and_int(spark):
    assert apply(spark, parse.to_money, [165.46, 0.1, 1e12, None], "double") == [
        decimal.Decimal("165.46"), decimal.Decimal("0.10"), None, None]
    assert apply(spark, parse.to_int, [1, 2**31, None], "bigint") == [1, None, None]


def test_rounded_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame([(5, 2), (-5, 2), (7, 3), (1, 0), (None, 2)], "a bigint, b bigint")
    got = [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [3, -3, 2, None, None]


def test_mean_to_cents(spark):
    df = spark.createDataFrame([(1001, 2), (1, 3), (0, 0)], "s bigint, n bigint")
    got = [None if r[0] is None else float(r[0]) for r in df.select(mean_to_cents(F.col("s"), F.col("n"))).collect()]
    assert got == [5.01, 0.0, None]


def test_keyed_unit_interval_range_and_repeatability(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("v"))
    u = df.select(crypto.keyed_unit_interval("k", F.col("v")).alias("u"))
    stats = u.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0 <= stats[0] and stats[1] < 1 and abs(stats[2] - 0.5) < 0.03
    again = df.select(crypto.keyed_unit_interval("k", F.col("v")).alias("u"))
    assert u.collect() == again.collect()


def test_minted_tokens_have_the_vault_shape(spark):
    secret = crypto.new_minting_secret()
    df = spark.createDataFrame([("user_id", "user_000001"), ("email", "a@x.io")], "f string, v string")
    tokens = [r[0] for r in df.select(crypto.minted_token(F.col("f"), F.col("v"), secret)).collect()]
    assert all(t.startswith("tok_") and len(t) == 26 for t in tokens)
    assert all(set(t[4:]) <= set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_") for t in tokens)
