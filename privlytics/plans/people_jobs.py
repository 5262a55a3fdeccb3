"""Jobs on stored people: erasure, access, updates, and renewed tokens after a key leak.

Each job changes several stored tables.  It writes the new tables first and then
switches to all of them at once (:mod:`privlytics.sources.versions`), so it can be
stopped at any point and simply be run again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privlytics.functions.crypto import pseudonym
from privlytics.functions.parse import INT_MAX
from privlytics.operators import anonymize as anon
from privlytics.operators import people as P
from privlytics.operators import vault as V
from privlytics.operators.loads import row_versions
from privlytics.operators.policy import load_policy
from privlytics.plans import duckdb_sql as q
from privlytics.plans.common import EXAMPLE_KEY, tables
from privlytics.plans.event_reports import ANONYMIZE_EVENTS_SQL
from privlytics.plans.jobs import ACTOR, in_parallel, store_reports
from privlytics.schemas import ANONYMIZED_USERS, AUDIT_LOG
from privlytics.session import fresh_path, prepare_session
from privlytics.sources.tables import read_stored, replace_table, table_path
from privlytics.sources.versions import VersionedTables, digest

K = EXAMPLE_KEY
AUDIT = "privacy_audit_log"


def audit_rows(spark: SparkSession, event_type: str, operation: str, counts: Mapping[str, int]) -> DataFrame:
    """One audit row per table; ``details`` has counts beyond the integer range in full."""
    now = dt.datetime.now(dt.timezone.utc)
    return spark.createDataFrame([(event_type, None, table, operation, n if n <= INT_MAX else None, ACTOR, None, now, {"records": str(n)})
                                  for table, n in counts.items()], AUDIT_LOG)


def stored_tables(spark: SparkSession, data_dir: str, key: str | bytes, root: str, *names: str) -> VersionedTables:
    """A new set of stored tables at ``root``: the named exports, a token vault and the anonymized tables.

    The exports are named where they lie, not copied, and must not change there any more.
    """
    prepare_session(spark)
    held = VersionedTables(spark, root)
    users, events, vault = tables(spark, data_dir, "user_profiles", "click_events", "token_vault")
    V.init_vault(spark, root, vault)
    folders = in_parallel(lambda: held.stage("anonymized_users", "first", anon.anonymize_users(users, key)),
                          lambda: held.stage("anonymized_events", "first", anon.anonymize_events(events, key)))
    held.commit(held.latest(), replace={**{n: table_path(data_dir, n) for n in names},
                                        "anonymized_users": folders[0], "anonymized_events": folders[1]})
    return held


# --- erasure ----------------------------------------------------------------------------


def run_erase_users(held: VersionedTables, requests: DataFrame, key: str | bytes) -> DataFrame:
    """Erase the people of ``requests`` from all stored tables; return a receipt per person.

    Removes their rows from ``user_profiles``, ``click_events``, ``token_vault`` and both
    anonymized tables, and adds the receipts and an audit row per changed table.  Tables
    without such rows are not written again.  A stopped run continues when it is repeated
    with the same requests; after a finished one, a repetition finds nothing to remove.

    The replaced folders still hold the erased rows until the storage's keeper deletes
    them; :meth:`~privlytics.sources.versions.VersionedTables.unused_folders` lists them.
    """
    spark, base = held.spark, held.latest()
    people = P.requested_people(requests)
    now = {n: held.read(n, base) for n in ("user_profiles", "click_events", "anonymized_users", "anonymized_events")}
    now[V.TABLE] = V.read_vault(spark, held.root, base)
    asked = people.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("user_id"))).first()
    label = f"erase-{digest(*asked, *[base.tables[n] for n in now])}"
    receipts = held.stage("erasure_receipts", label, P.erasure_receipts(
        people, now["user_profiles"], now["click_events"], now[V.TABLE], key))

    tokens = people.select(pseudonym(F.col("user_id"), key).alias("user_token"))
    values = P.vault_values(people, now["user_profiles"]).select("original_value").distinct()
    erased = {"user_profiles": people, "click_events": people, "anonymized_users": tokens, "anonymized_events": tokens, V.TABLE: values}

    def kept_rows(name: str) -> tuple[str, int] | None:
        """The table without the erased rows and how many these are, or nothing if there are none."""
        rows, column = now[name], erased[name].columns[0]
        if rows.join(erased[name], column, "left_semi").isEmpty():
            return None
        kept = rows.join(erased[name], column, "left_anti").select(*rows.columns)
        folder = V.store_rows(kept, held.root) if name == V.TABLE else held.stage(name, label, kept)
        return folder, rows.count() - spark.read.parquet(folder).count()  # from the files' footers

    changed = {n: x for n, x in zip(now, in_parallel(*[lambda n=n: kept_rows(n) for n in now])) if x}
    added = {"erasure_receipts": receipts}
    if changed:
        added[AUDIT] = held.stage(AUDIT, label, audit_rows(spark, "erasure", "delete", {n: x[1] for n, x in changed.items()}))
    held.commit(base, replace={n: x[0] for n, x in changed.items()}, append=added, read=list(now))
    return spark.read.parquet(receipts)


def erase_users_job(spark: SparkSession, data_dir: str, key: str | bytes = K, root: str | None = None) -> DataFrame:
    """Erase everybody in the batch of arrivals from the stored tables, as an example of requests.

    Without ``root`` the tables are set up in the work folder first.
    """
    (requests,) = tables(spark, data_dir, "user_arrivals")
    held = VersionedTables(spark, root) if root else stored_tables(
        spark, data_dir, key, fresh_path(spark, "stored-tables"), "user_profiles", "click_events")
    return run_erase_users(held, requests, key)


# --- access -----------------------------------------------------------------------------


def run_subject_access(held: VersionedTables, requests: DataFrame) -> DataFrame:
    """Export everything stored about the people of ``requests``; return ``user_id``, ``table_name`` and ``record``.

    The export is one table in which a person's records lie together, in one file or, for
    someone with very many, in a few; :func:`hand_over` takes one person's part out.
    The audit log gets a row per table read.
    """
    spark, base = held.spark, held.latest()
    sources = {n: held.read(n, base) for n in ("user_profiles", "click_events", "event_messages")}
    sources[V.TABLE] = V.read_vault(spark, held.root, base)
    records = P.stored_records(P.requested_people(requests), sources)
    label = uuid.uuid4().hex
    folder = held.stage("subject_access", label, records.hint("rebalance", "user_id").sortWithinPartitions("user_id", "table_name"))
    export = spark.read.parquet(folder)
    found = {r.table_name: r.n for r in export.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}  # one row per table
    audit = held.stage(AUDIT, label, audit_rows(spark, "subject_access", "read", {n: found.get(n, 0) for n in sources}))
    held.commit(base, append={"subject_access": folder, AUDIT: audit})
    return export


def hand_over(export: DataFrame, user_id: str, target: str) -> None:
    """Write one person's records of an export to ``target`` as JSON Lines, one folder per table.

    Only the files and row groups that can hold the person are read.
    """
    export.where(F.col("user_id") == user_id).select("table_name", "record").coalesce(1).write.partitionBy("table_name").text(target)


def subject_access_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export what is stored about everybody in the batch of arrivals, as an example of requests."""
    (requests,) = tables(spark, data_dir, "user_arrivals")
    if root:
        return run_subject_access(VersionedTables(spark, root), requests)
    held = VersionedTables(spark, fresh_path(spark, "stored-tables"))
    (vault,) = tables(spark, data_dir, "token_vault")
    V.init_vault(spark, held.root, vault)
    held.commit(held.latest(), replace={n: table_path(data_dir, n) for n in ("user_profiles", "click_events", "event_messages")})
    return run_subject_access(held, requests)


# --- key rotation -----------------------------------------------------------------------


def renew_tokens(events: DataFrame, users: DataFrame, old_key: str | bytes, new_key: str | bytes) -> DataFrame:
    """``events`` with the new key's token for each old one of a user of ``users``, and NULL for others.

    The distinct tokens are hashed, not both sides sorted, so a task holds its share of
    them while the events pass through, however many one user has.
    """
    ids = users.where("user_id != ''").select("user_id").distinct()
    renewed = ids.select(pseudonym(F.col("user_id"), old_key).alias("user_token"), pseudonym(F.col("user_id"), new_key).alias("_new_token"))
    return events.join(renewed.hint("shuffle_hash"), "user_token", "left").select(
        *[F.col("_new_token").alias(c) if c == "user_token" else F.col(c) for c in events.columns])


def run_rotate_token_key(held: VersionedTables, old_key: str | bytes, new_key: str | bytes) -> DataFrame:
    """Give stored anonymized events and users the tokens of a new key; return the events.

    The raw clickstream is not needed: the ids of ``user_profiles`` lead from old to new
    tokens.  An event whose token belongs to none of them loses it; ``token_rotations``
    reports how many.  Events and users change together, and a finished rotation is
    not repeated, as the old tokens are gone by then.
    """
    spark, base = held.spark, held.latest()
    secret, old = (k.encode() if isinstance(k, str) else k for k in (new_key, old_key))
    job = f"rotate-{hmac.new(secret, old, hashlib.sha256).hexdigest()[:16]}"
    if job in base.steps:
        return held.read("anonymized_events", base)
    users, events = held.read("user_profiles", base), held.read("anonymized_events", base)
    new_events = renew_tokens(events, users, old_key, new_key)
    label = f"{job}-{digest(base.tables['user_profiles'], base.tables['anonymized_events'])}"
    event_folder, user_folder = in_parallel(lambda: held.stage("anonymized_events", label, new_events),
                                            lambda: held.stage("anonymized_users", label, anon.anonymize_users(users, new_key)))

    def tokens(rows: DataFrame, name: str) -> DataFrame:
        return rows.agg(F.count(F.lit(1)).alias(f"{name}_events"), F.count("user_token").alias(f"{name}_tokens"))

    new_events = spark.read.parquet(event_folder)
    before, after = tokens(events, "old").first(), tokens(new_events, "new").first()
    report = spark.createDataFrame([(job, after.new_events, after.new_tokens, before.old_tokens - after.new_tokens)],
                                   "job string, events long, with_token long, left_without_token long")
    held.commit(base, replace={"anonymized_events": event_folder, "anonymized_users": user_folder},
                append={"token_rotations": held.stage("token_rotations", label, report)}, read=["user_profiles"], step=(job, 0))
    return new_events


def rotate_token_key_job(spark: SparkSession, data_dir: str, key: str | bytes = K, new_key: str | bytes = f"{K}-2",
                         root: str | None = None) -> DataFrame:
    """Renew the tokens of the stored anonymized tables under ``new_key``."""
    held = VersionedTables(spark, root) if root else stored_tables(spark, data_dir, key, fresh_path(spark, "stored-tables"), "user_profiles")
    return run_rotate_token_key(held, key, new_key)


# --- reversible tokens --------------------------------------------------------------------

EVENT_TYPES = {"user_id": "user_id", "ip_address": "ip_address", "session_id": "sensitive_id", "search_query": "free_text"}


def run_reversible_events(held: VersionedTables, events: DataFrame, users: DataFrame, policies: DataFrame, key: str | bytes,
                          types: Mapping[str, str] | None = None) -> DataFrame:
    """Anonymize the clickstream by type and the users by policy, with tokens of one vault; return the events.

    The vault at the tables' folder is read once, for the distinct values of both.  New
    tokens are stored there before they are written anywhere else.  Both tables join on
    the token, and :func:`~privlytics.operators.vault.detokenize` leads back to the users.
    """
    spark, types = held.spark, types or EVENT_TYPES
    rules = load_policy(policies, "users", users.columns)
    values = V.distinct_values(events, V.tokenized_by_type(events.columns, types)).unionByName(
        V.distinct_values(users, V.tokenized_by_policy(users.columns, rules))).distinct()
    found, _ = V.resolve_tokens(spark, values, held.root)
    label = uuid.uuid4().hex
    folders = in_parallel(
        lambda: held.stage("reversible_events", label, V.anonymize_by_type_reversibly(spark, events, types, key, held.root, tokens=found)),
        lambda: held.stage("reversible_users", label, V.apply_policy_reversibly(spark, users, rules, key, held.root, tokens=found)))
    held.commit(held.latest(), replace={"reversible_events": folders[0], "reversible_users": folders[1]})
    return spark.read.parquet(folders[0])


def reversible_events_job(spark: SparkSession, data_dir: str, key: str | bytes = K, root: str | None = None) -> DataFrame:
    """The clickstream with vault tokens for user ids, and users with the same tokens beside it.

    Without ``root`` the stored ``token_vault`` is copied to the work folder first.
    """
    events, users, vault, policies = tables(spark, data_dir, "click_events", "user_profiles", "token_vault", "field_policies")
    held = VersionedTables(spark, root or fresh_path(spark, "reversible-events"))
    if not root:
        V.init_vault(spark, held.root, vault)
    return run_reversible_events(held, events, users, policies, key)


# --- updates ------------------------------------------------------------------------------


def run_update_users(held: VersionedTables, arrivals: DataFrame, key: str | bytes) -> DataFrame:
    """Apply arrived users to the stored ``anonymized_users`` as updates; return all versions.

    ``anonymized_users`` then holds the current rows, and ``anonymized_user_history`` the
    replaced ones as well.  ``user_updates`` counts new, changed and unchanged users of each
    batch.  A batch that was applied before is recognized by its content and changes nothing.
    """
    spark, base = held.spark, held.latest()
    batch = anon.anonymize_users(arrivals, key, keep=("arrival_seq",))
    content = batch.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*batch.columns))).first()
    job = f"update-{digest(*content)}"
    if job in base.steps:
        return _batch_versions(held, job)
    stored = held.read("anonymized_users", base).select(*[f.name for f in ANONYMIZED_USERS.fields])
    label = f"{job}-{digest(base.tables['anonymized_users'])}"
    versions = spark.read.parquet(held.stage("user_versions", label, row_versions(stored, batch, "user_token", "arrival_seq")))
    current, old = F.col("replaced_by").isNull(), F.col("arrival_seq").isNull()
    folders = in_parallel(
        lambda: held.stage("anonymized_users", label, versions.where(current).drop("replaced_by")),
        lambda: held.stage("anonymized_user_history", label, versions.where(~current).withColumn("batch", F.lit(job))))
    users = versions.groupBy("user_token").agg(F.bool_or(old).alias("known"), F.bool_or(~old).alias("updated"))
    arrived = batch.where("user_token is not null").select("user_token").distinct()
    report = arrived.join(users, "user_token").agg(
        F.lit(job).alias("batch"), F.count_if(~F.col("known")).alias("new_users"), F.count_if(F.col("known") & F.col("updated")).alias("changed_users"),
        F.count_if(~F.col("updated")).alias("unchanged_users"))
    held.commit(base, replace={"anonymized_users": folders[0]}, step=(job, 0), append={
        "anonymized_user_history": folders[1], "user_updates": held.stage("user_updates", label, report)})
    return _batch_versions(held, job)


def _batch_versions(held: VersionedTables, job: str) -> DataFrame:
    """The current rows and those that a batch has replaced."""
    replaced = held.read("anonymized_user_history").where(F.col("batch") == job).drop("batch")
    return held.read("anonymized_users").withColumn("replaced_by", F.lit(None).cast("long")).unionByName(replaced)


def update_users_job(spark: SparkSession, data_dir: str, key: str | bytes = K, root: str | None = None) -> DataFrame:
    """Apply the batch of arrivals to the anonymized users as updates, keeping replaced versions."""
    users, arrivals = tables(spark, data_dir, "user_profiles", "user_arrivals")
    held = VersionedTables(spark, root or fresh_path(spark, "updated-users"))
    if not root:
        held.commit(held.latest(), replace={"anonymized_users": held.stage("anonymized_users", "first", anon.anonymize_users(users, key))})
    return run_update_users(held, arrivals, key)


# --- the same results in SQL ----------------------------------------------------------------

ERASE_USERS_JOB_SQL = f"""WITH r AS (SELECT DISTINCT user_id FROM user_arrivals WHERE user_id != ''),
i AS (SELECT user_id, user_id AS original_value FROM r
 UNION SELECT user_id, email FROM user_profiles SEMI JOIN r USING (user_id) WHERE email != '')
SELECT {q.pseudonym('user_id', K)} AS user_token,
 (SELECT count(*) FROM user_profiles u WHERE u.user_id = r.user_id) AS profile_rows,
 (SELECT count(*) FROM click_events e WHERE e.user_id = r.user_id) AS event_rows,
 (SELECT count(*) FROM token_vault v JOIN i USING (original_value) WHERE i.user_id = r.user_id) AS vault_rows
FROM r"""

ROTATE_TOKEN_KEY_JOB_SQL = f"""WITH m AS (SELECT DISTINCT {q.pseudonym('user_id', K)} AS old_token, {q.pseudonym('user_id', f'{K}-2')} AS new_token
 FROM user_profiles WHERE user_id != '')
SELECT e.* REPLACE (m.new_token AS user_token) FROM ({ANONYMIZE_EVENTS_SQL}) e LEFT JOIN m ON e.user_token = m.old_token"""


# --- linked accounts ----------------------------------------------------------------------


def linked_accounts_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Groups of accounts that share an e-mail address or phone number, directly or through others.

    Whoever handles a request for access or erasure looks up the person's other accounts
    here.  The groups name raw user ids, so they are written to the raw zone under ``root``
    only; ``group_sizes`` beside them tells how many groups have how many accounts.
    """
    (users,) = tables(spark, data_dir, "user_profiles")
    target = f"{root or fresh_path(spark, 'zones')}/raw/linked_accounts"
    replace_table(P.linked_accounts(users), target)
    stored = read_stored(spark, target)
    sizes = stored.where("user_id = group_id").groupBy("accounts").agg(F.count(F.lit(1)).alias("groups"))
    store_reports(spark, target, {"accounts": stored.count()}, {"group_sizes": sizes})
    return stored


LINKED_ACCOUNTS_JOB_SQL = r"""WITH RECURSIVE c AS (
 SELECT DISTINCT user_id, 'e' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
 FROM user_profiles WHERE instr(trim(email, ' '), '@') > 1
 UNION SELECT user_id, 'p' || right(d, 10) FROM (
  SELECT user_id, regexp_replace(regexp_extract(phone, '^[^xX]*'), '[^0-9]', '', 'g') AS d FROM user_profiles) WHERE length(d) >= 10),
l AS (SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM c x JOIN c y USING (contact)),
r AS (SELECT DISTINCT user_id, user_id AS other FROM user_profiles UNION SELECT r.user_id, l.b FROM r JOIN l ON r.other = l.a)
SELECT user_id, min(other) AS group_id, count(*) AS accounts FROM r GROUP BY user_id"""
