"""What is stored about people who ask for their data or its erasure."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privlytics.functions.crypto import pseudonym
from privlytics.functions.text import ascii_digits
from privlytics.operators.components import connected_components
from privlytics.schemas import MESSAGE_JSON
from privlytics.streaming.decode import parse_object

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def requested_people(requests: DataFrame) -> DataFrame:
    """Distinct non-empty ``user_id`` of a table of requests."""
    return requests.where("user_id != ''").select("user_id").distinct()


def vault_values(people: DataFrame, users: DataFrame) -> DataFrame:
    """The values under which a token vault may know each person: the id and the e-mails of the profile rows.

    Distinct (``user_id``, ``original_value``); an e-mail shared by two people is there for both.
    """
    emails = users.where("email != ''").select("user_id", F.col("email").alias("original_value")).join(people, "user_id", "left_semi")
    return people.select("user_id", F.col("user_id").alias("original_value")).unionByName(emails).distinct()


def erasure_receipts(people: DataFrame, users: DataFrame, events: DataFrame, vault: DataFrame, key: str | bytes) -> DataFrame:
    """Per person, the rows that an erasure removes: ``user_token``, ``profile_rows``, ``event_rows``, ``vault_rows``.

    Rows are counted per id before the join, so an account with much of the
    clickstream is one row by then.  A vault row of two people counts for both.
    """
    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    per_value = vault.groupBy("original_value").agg(F.count(F.lit(1)).alias("n"))
    in_vault = vault_values(people, users).join(per_value, "original_value").groupBy("user_id").agg(F.sum("n").alias("vault_rows"))
    out = people
    for part in (counted(users, "profile_rows"), counted(events, "event_rows"), in_vault):
        out = out.join(part, "user_id", "left")
    return out.select(pseudonym(F.col("user_id"), key).alias("user_token"),
                      *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("profile_rows", "event_rows", "vault_rows")])


def as_json(columns: list[str]) -> Column:
    """A row as a JSON object: one member per column that is not NULL, times in UTC as ISO-8601 text."""
    return F.to_json(F.struct(*columns), JSON_OPTIONS)


def stored_records(people: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every stored row about ``people`` as ``user_id``, ``table_name`` and ``record``, a JSON object.

    ``tables`` holds ``user_profiles``, ``click_events``, ``event_messages`` and
    ``token_vault``.  Repeated rows each give a record; a message's record is its value.
    A vault row of two people is there for both.
    """
    def records(name: str, rows: DataFrame, record: Column) -> DataFrame:
        return rows.select("user_id", F.lit(name).alias("table_name"), record.alias("record"))

    users, events, vault = (tables[n] for n in ("user_profiles", "click_events", "token_vault"))
    text = F.col("value").cast("string")
    sent = tables["event_messages"].select(parse_object(text, MESSAGE_JSON)["user_id"].alias("user_id"), text.alias("value"))
    parts = [
        records("user_profiles", users.join(people, "user_id", "left_semi"), as_json(users.columns)),
        records("click_events", events.join(people, "user_id", "left_semi"), as_json(events.columns)),
        records("event_messages", sent.join(people, "user_id", "left_semi"), F.col("value")),
        records("token_vault", vault.join(vault_values(people, users), "original_value"), as_json(vault.columns)),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def contacts(users: DataFrame) -> DataFrame:
    """Distinct ``user_id`` and ``contact``: the e-mail addresses and phone numbers by which accounts can be told to belong together.

    E-mails are compared without surrounding spaces and with A-Z as a-z; one without a
    name before its first ``@`` is no contact.  Of a phone number the last ten digits
    before an extension count; shorter ones are no contact.
    """
    email = F.translate(F.trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    digits = ascii_digits(F.regexp_replace("phone", "(?s)[xX].*", ""))
    found = F.array(F.when(F.instr(email, "@") > 1, F.concat(F.lit("email "), email)),
                    F.when(F.length(digits) >= 10, F.concat(F.lit("phone "), F.right(digits, F.lit(10)))))
    return users.select("user_id", F.explode(found).alias("contact")).where("contact IS NOT NULL").distinct()


def linked_accounts(users: DataFrame) -> DataFrame:
    """``user_id``, ``group_id`` and ``accounts`` of every account, grouped by shared contacts.

    Accounts that share a contact are in one group, and so are those linked through
    others.  ``group_id`` is the group's first ``user_id``.  Each account is linked to the
    first one of its contact only, so a contact of very many accounts gives as many links
    as it has accounts.
    """
    held = contacts(users)
    first = held.groupBy("contact").agg(F.min("user_id").alias("b"))
    links = held.join(first, "contact").select(F.col("user_id").alias("a"), "b").where("a != b").distinct()
    nodes = connected_components(links)
    groups = nodes.groupBy("component").agg(F.min("node").alias("group_id"), F.count(F.lit(1)).alias("accounts"))
    linked = nodes.join(groups, "component").select(F.col("node").alias("user_id"), "group_id", "accounts")
    return users.select("user_id").distinct().join(linked, "user_id", "left").select(
        "user_id", F.coalesce("group_id", "user_id").alias("group_id"), F.coalesce("accounts", F.lit(1).cast("long")).alias("accounts"))
