"""Laws of the privacy operators: k-anonymity, private counts, noise, encryption and the vault."""

from __future__ import annotations

import secrets
from collections import Counter

import pytest
from pyspark.sql import functions as F

from privlytics.operators import privacy as P
from privlytics.operators import vault as V
from privlytics.plans import privacy_reports as PR
from privlytics.plans import user_reports as UR
from privlytics.plans.common import anonymized_users
from privlytics.session import fresh_path


def test_k_anonymity_laws(spark, odd):
    users = anonymized_users(spark, odd)
    groups = P.quasi_identifier_groups(users, P.QUASI_IDENTIFIERS, "user_token", 2)
    assert groups.agg(F.sum("rows")).first()[0] == users.count()
    sizes = []
    for k in (1, 2, 3, 5):
        kept = P.enforce_k_anonymity(users, P.QUASI_IDENTIFIERS, k)
        per_group = kept.groupBy(*P.QUASI_IDENTIFIERS).agg(F.countDistinct("user_token").alias("d"))
        assert per_group.filter(F.col("d") < k).count() == 0
        big = P.quasi_identifier_groups(users, P.QUASI_IDENTIFIERS, "user_token", k).filter(~F.col("below_k"))
        assert kept.count() == (big.agg(F.sum("rows")).first()[0] or 0)
        sizes.append(kept.count())
    assert sizes == sorted(sizes, reverse=True)


def test_k_anonymity_keeps_null_groups(spark):
    rows = [(f"t{i}", None, "M", None, None) for i in range(3)] + [("t9", "18-24", "F", "West", "123**")]
    df = spark.createDataFrame(rows, "user_token string, age_bucket string, gender string, region string, "
                                     "zip_prefix string")
    kept = P.enforce_k_anonymity(df, P.QUASI_IDENTIFIERS, 3)
    assert sorted(r.user_token for r in kept.collect()) == ["t0", "t1", "t2"]


def test_private_counts_bounds_each_user(spark):
    # Made-up events: user a has 10 clicks and 10 views, b has 1 click.
    rows = [("a", "click")] * 10 + [("a", "page_view")] * 10 + [("b", "click")] + [(None, "click")] + [("c", "other")]
    df = spark.createDataFrame(rows, "user_id string, event_type string")
    out = P.private_counts(df, "event_type", ["click", "page_view", "purchase"], "user_id", epsilon=1e9,
                           max_rows=4, seed=b"fixed test seed").collect()
    got = {r.event_type: r.noisy_count for r in out}
    assert set(got) == {"click", "page_view", "purchase", P.OTHER_GROUP}
    assert got[P.OTHER_GROUP] == 1                  # the event of c
    assert got["purchase"] == 0
    assert got["click"] + got["page_view"] == 5      # a contributes 4, b contributes 1
    assert all(r.noise_scale == pytest.approx(4e-9) for r in out)


def test_private_counts_noise_has_the_laplace_scale(spark, sf001):
    listed = [F.lit(t) for t in PR.EVENT_TYPES]
    exact = {r.event_type: r.n for r in spark.read.parquet(f"{sf001}/click_events.parquet")
             .groupBy(F.when(F.col("event_type").isin(listed), F.col("event_type")).otherwise(P.OTHER_GROUP).alias("event_type")).agg(F.count(F.lit(1)).alias("n")).collect()}
    out = PR.private_counts(spark, sf001, epsilon=1.0, max_rows=10_000, seed=secrets.token_bytes(16)).collect()
    for r in out:
        # Each user contributes far below the bound here, so only noise separates the counts.
        assert abs(r.noisy_count - exact.get(r.event_type, 0)) <= P.laplace_quantile(r.noise_scale, 0.999999) + 1


def test_add_noise_laws(spark, sf001):
    rows = UR.add_noise(spark, sf001).collect()
    us = []
    for r in rows:
        if r.lifetime_value is None:
            assert r.lifetime_value_noisy is None
            continue
        assert abs(r.lifetime_value_noisy - r.lifetime_value) <= 0.05 * abs(r.lifetime_value) + 1e-9
        if r.lifetime_value:
            us.append(r.lifetime_value_noisy / r.lifetime_value - 1)
    assert abs(sum(us) / len(us)) < 0.01
    again = {(r.user_id, r.lifetime_value, r.lifetime_value_noisy) for r in UR.add_noise(spark, sf001).collect()}
    assert again == {(r.user_id, r.lifetime_value, r.lifetime_value_noisy) for r in rows}
    other = UR.add_noise(spark, sf001, key="another-key").collect()
    assert sum(a.lifetime_value_noisy != b.lifetime_value_noisy for a, b in zip(
        sorted(rows, key=repr), sorted(other, key=repr)) if a.lifetime_value) > 0


def test_encryption_round_trip_and_wrong_key(spark, odd):
    key = secrets.token_bytes(32)
    rows = UR.encrypt_columns(spark, odd, key).collect()
    raw = spark.read.parquet(f"{odd}/user_profiles.parquet").collect()
    assert Counter((r.user_id, r.email_decrypted, r.phone_decrypted) for r in rows) == \
        Counter((r.user_id, r.email, r.phone) for r in raw)
    for r in rows:
        if r.email_decrypted:
            assert r.email_decrypted.encode() not in bytes(r.email_encrypted)
        assert (r.email_encrypted is None) == (r.email_decrypted is None)
    from privlytics.operators.anonymize import decrypt_columns
    sample = next(r for r in rows if r.email_encrypted is not None)
    enc = spark.createDataFrame([(bytes(sample.email_encrypted),)], "c binary")
    assert decrypt_columns(enc, ["c"], secrets.token_bytes(32)).first()[0] is None
    assert decrypt_columns(enc, ["c"], key).first()[0] == sample.email_decrypted


def test_vault_laws(spark, odd):
    vault = fresh_path(spark, "test-vault")
    V.init_vault(spark, vault, spark.read.parquet(f"{odd}/token_vault.parquet"))
    before = V.read_vault(spark, vault).count()
    first = PR.tokenize_with_vault(spark, odd, vault).collect()
    after_first = V.read_vault(spark, vault)
    entries = after_first.collect()
    assert len({(e.field, e.original_value) for e in entries}) == len(entries)
    assert len({e.token for e in entries}) == len(entries)
    seen: dict[tuple[str, str], str] = {}
    new_pairs = set()
    for r in first:
        for field, value, token in (("user_id", r.user_id, r.user_id_token), ("email", r.email, r.email_token)):
            if value in (None, ""):
                assert token is None
                continue
            assert token.startswith("tok_") and len(token) == 26
            assert seen.setdefault((field, value), token) == token
            new_pairs.add((field, value))
    stored = {(e.field, e.original_value): e.token
              for e in spark.read.parquet(f"{odd}/token_vault.parquet").collect()}
    for pair, token in seen.items():
        if pair in stored:
            assert stored[pair] == token
    assert after_first.count() == before + len(new_pairs - set(stored))
    second = PR.tokenize_with_vault(spark, odd, vault).collect()
    assert V.read_vault(spark, vault).count() == after_first.count()
    assert sorted(map(tuple, second), key=repr) == sorted(map(tuple, first), key=repr)
    restored = V.detokenize(
        spark.createDataFrame([(r.user_id_token, r.email_token) for r in first] + [("tok_AAAAAAAAAAAAAAAAAAAAAA", None)],
                              "a string, b string"),
        {"a": ("user_id", "a_value"), "b": ("email", "b_value")}, V.read_vault(spark, vault)).collect()
    want = Counter((r.user_id or None, r.email or None) for r in first) + Counter([(None, None)])
    assert Counter((r.a_value, r.b_value) for r in restored) == want


def test_vault_has_one_writer(spark):
    vault = fresh_path(spark, "locked-vault")
    V.init_vault(spark, vault)
    with V.writer_lock(spark, vault):
        with pytest.raises(V.VaultBusy):
            with V.writer_lock(spark, vault):
                pass
    with V.writer_lock(spark, vault):
        pass


def test_k_anonymity_search_deals_more_users_over_more_tasks(spark, odd, monkeypatch, capsys):
    users = spark.read.parquet(f"{odd}/user_profiles.parquet")
    want = Counter(map(tuple, P.k_anonymity_search(users).collect()))
    monkeypatch.setattr(P, "LIFTED_ROWS_PER_TASK", users.count() / 13)
    dealt = P.k_anonymity_search(users)
    dealt.explain()
    assert ", 13), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert Counter(map(tuple, dealt.collect())) == want
