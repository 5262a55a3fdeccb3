"""Anonymization transforms over whole tables.

Each operator rewrites named columns with native expressions in one
``select``: no shuffle, no Python worker, and the same code serves batch and
streaming DataFrames.  Columns named but absent from the table are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privlytics.functions import crypto, text
from privlytics.functions.parse import parse_iso_timestamp, to_int, to_money

ColumnRule = Callable[[Column], Column]


def rewrite_columns(
    df: DataFrame, cols: Iterable[str], rule: ColumnRule, rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply ``rule`` to each listed column that exists.

    A column is rewritten in place, or, when ``rename`` maps it to another
    name, the result is placed right after the untouched input column.
    """
    wanted = set(cols)
    rename = dict(rename or {})
    out: list[Column] = []
    for name in df.columns:
        if name not in wanted:
            out.append(F.col(name))
            continue
        result = rule(F.col(name))
        target = rename.get(name, name)
        if target == name:
            out.append(result.alias(name))
        else:
            out.extend([F.col(name), result.alias(target)])
    return df.select(*out)


def hash_columns(df: DataFrame, cols: Iterable[str], key: str | bytes, suffix: str | None = None) -> DataFrame:
    """Keyed HMAC-SHA256 hex digests; with ``suffix`` the digest sits beside the input."""
    cols = list(cols)
    rename = {c: c + suffix for c in cols} if suffix else None
    return rewrite_columns(df, cols, lambda c: crypto.hmac_sha256_hex(c, key), rename)


def pseudonymize(df: DataFrame, cols: Iterable[str], key: str | bytes, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Replace ids by ``tok_`` + 20 hex digits of their HMAC: stable and joinable, not reversible."""
    return rewrite_columns(df, cols, lambda c: crypto.pseudonym(c, key), rename)


def mask_email(df: DataFrame, cols: Iterable[str], rename: Mapping[str, str] | None = None) -> DataFrame:
    """Mask e-mail addresses, keeping the first character and the domain."""
    return rewrite_columns(df, cols, text.mask_email, rename)


def mask_phone(df: DataFrame, cols: Iterable[str], rename: Mapping[str, str] | None = None) -> DataFrame:
    """Reduce phone numbers to '***-***-' and their last four digits."""
    return rewrite_columns(df, cols, text.mask_phone, rename)


def mask_ip(df: DataFrame, cols: Iterable[str], rename: Mapping[str, str] | None = None) -> DataFrame:
    """Zero the last part of four-part IP addresses."""
    return rewrite_columns(df, cols, text.mask_ip, rename)


def generalize_zip(df: DataFrame, cols: Iterable[str], rename: Mapping[str, str] | None = None) -> DataFrame:
    """Reduce ZIP codes to their first three digits."""
    return rewrite_columns(df, cols, text.generalize_zip, rename)


def generalize_city(df: DataFrame, cols: Iterable[str], rename: Mapping[str, str] | None = None) -> DataFrame:
    """Replace cities by their region."""
    return rewrite_columns(df, cols, text.generalize_city, rename)


def generalize_age(df: DataFrame, cols: Iterable[str], rename: Mapping[str, str] | None = None) -> DataFrame:
    """Replace ages by fixed age buckets."""
    return rewrite_columns(df, cols, text.generalize_age, rename)


def suppress_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Set every value of the listed columns to NULL, keeping each column and its type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    wanted = set(cols)
    return df.select(*[F.lit(None).cast(types[c]).alias(c) if c in wanted else F.col(c) for c in df.columns])


def noise_factor(key: str | bytes, id_col: Column, column_name: str, fraction: float) -> Column:
    """``1 + u`` with ``u`` uniform in [-fraction, fraction], fixed by key, id and column name."""
    u = crypto.keyed_unit_interval(key, id_col, F.lit(column_name))
    return F.lit(1.0) + (u * 2.0 - 1.0) * F.lit(float(fraction))


def add_noise(
    df: DataFrame, cols: Iterable[str], id_col: str, key: str | bytes, fraction: float = 0.05,
    suffix: str | None = None,
) -> DataFrame:
    """Multiply numeric columns by a bounded, repeatable random factor.

    This is perturbation only; it gives no differential-privacy guarantee (see
    :func:`privlytics.operators.privacy.private_counts` for that).
    """
    if not 0 <= fraction < 1:
        raise ValueError("fraction must lie in [0, 1)")
    cols = list(cols)
    rename = {c: c + suffix for c in cols} if suffix else {}
    out: list[Column] = []
    for name in df.columns:
        if name not in cols:
            out.append(F.col(name))
            continue
        noisy = (F.col(name).cast("double") * noise_factor(key, F.col(id_col), name, fraction))
        target = rename.get(name, name)
        if target == name:
            out.append(noisy.alias(name))
        else:
            out.extend([F.col(name), noisy.alias(target)])
    return df.select(*out)


def encrypt_columns(df: DataFrame, cols: Iterable[str], key: bytes, suffix: str = "_encrypted") -> DataFrame:
    """Add AES-GCM ciphertexts of the listed text columns (authenticated encryption)."""
    return rewrite_columns(df, cols, lambda c: crypto.encrypt_text(c, key), {c: c + suffix for c in cols})


def decrypt_columns(df: DataFrame, cols: Iterable[str], key: bytes, rename: Mapping[str, str] | None = None) -> DataFrame:
    """Decrypt ciphertext columns; a wrong key gives NULL, never plain text."""
    return rewrite_columns(df, cols, lambda c: crypto.decrypt_text(c, key), rename)


# --- type-driven dispatch -------------------------------------------------

# Default method for each personal-data type.
DEFAULT_METHODS = {
    "email": "hash", "ssn": "hash", "name": "hash", "date_of_birth": "hash", "sensitive_id": "hash",
    "credit_card": "mask", "phone": "mask", "ip_address": "mask",
    "address": "generalize", "zip_code": "generalize",
    "user_id": "tokenize",
}
METHODS = ("hash", "mask", "generalize", "suppress", "tokenize", "noise")


def column_rule(pii_type: str | None, method: str, key: str | bytes) -> ColumnRule:
    """The Column rule for a (type, method) pair.

    ``mask`` knows e-mails, phones and IPs and hashes other types; ``generalize``
    knows cities (address), ZIP codes and ages (no type) and refuses the rest
    rather than pass clear text.  ``tokenize`` gives the keyed pseudonym; random
    vault tokens need :func:`privlytics.operators.vault.tokenize_with_vault`.
    """
    if method == "hash":
        return lambda c: crypto.hmac_sha256_hex(c, key)
    if method == "tokenize":
        return lambda c: crypto.pseudonym(c, key)
    if method == "mask":
        return {"email": text.mask_email, "phone": text.mask_phone, "ip_address": text.mask_ip}.get(
            pii_type, lambda c: crypto.hmac_sha256_hex(c, key)
        )
    if method == "generalize":
        rules = {"address": text.generalize_city, "zip_code": text.generalize_zip, None: text.generalize_age,
                 "age": text.generalize_age}
        if pii_type not in rules:
            raise ValueError(f"no generalization is defined for type {pii_type!r}")
        return rules[pii_type]
    raise ValueError(f"method {method!r} has no column rule")


def anonymize_by_type(
    df: DataFrame, types: Mapping[str, str], key: str | bytes, methods: Mapping[str, str] | None = None,
    id_col: str | None = None,
) -> DataFrame:
    """Anonymize columns chosen by personal-data type with each type's default method.

    ``types`` maps column names to types; a type without a method of its own is
    hashed.  ``methods`` overrides the method of a column.  Listed columns absent from the table are skipped.
    """
    methods = dict(methods or {})
    present = {f.name: f.dataType for f in df.schema.fields}
    out: list[Column] = []
    for name in df.columns:
        if name not in types:
            out.append(F.col(name))
            continue
        pii_type = types[name]
        method = methods.get(name) or DEFAULT_METHODS.get(pii_type, "hash")
        if method == "suppress":
            out.append(F.lit(None).cast(present[name]).alias(name))
        elif method == "noise":
            if id_col is None:
                raise ValueError("method 'noise' needs id_col")
            out.append((F.col(name).cast("double") * noise_factor(key, F.col(id_col), name, 0.05)).alias(name))
        else:
            out.append(column_rule(pii_type, method, key)(F.col(name)).alias(name))
    return df.select(*out)


# --- fixed shapes of the stored anonymized tables -------------------------


def conform_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give columns the types of ``schema``; values that do not convert become NULL.

    Timestamps are parsed from exported ISO text (UTC unless an offset is
    given), decimals are rounded half-up to their scale, whole numbers are
    range-checked; columns absent from ``schema`` pass unchanged.
    """
    wanted = {f.name: f.dataType for f in schema.fields}
    out: list[Column] = []
    for name in df.columns:
        target = wanted.get(name)
        c = F.col(name)
        if target is None or target == df.schema[name].dataType:
            out.append(c)
        elif isinstance(target, T.TimestampType):
            out.append(parse_iso_timestamp(c).alias(name))
        elif isinstance(target, T.DecimalType):
            out.append(F.round(c.try_cast("decimal(38,10)"), target.scale).try_cast(target).alias(name))
        else:
            out.append(c.try_cast(target).alias(name))
    return df.select(*out)


# Declared types of the stored user table's typed columns.
USER_TYPES = T.StructType([
    T.StructField("age", T.IntegerType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("last_login", T.TimestampType()), T.StructField("lifetime_value", T.DecimalType(10, 2)),
    T.StructField("total_purchases", T.IntegerType()),
])


def conform_user_types(users: DataFrame) -> DataFrame:
    """Raw user export with declared types: times, money and counts; bad values give NULL."""
    return conform_types(users, USER_TYPES)


def anonymize_users(users: DataFrame, key: str | bytes, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw user rows to the 17-column anonymized user row, in one projection.

    One token, three digests, three generalizations, two masks, four typed
    columns and four unchanged ones.  No output column holds an input e-mail,
    name, phone or user id.  Columns named in ``keep`` (such as a load
    sequence number) are carried in front unchanged.
    """
    c = F.col
    return users.select(
        *[c(k) for k in keep],
        crypto.pseudonym(c("user_id"), key).alias("user_token"),
        crypto.hmac_sha256_hex(c("email"), key).alias("email_hash"),
        crypto.hmac_sha256_hex(c("first_name"), key).alias("first_name_hash"),
        crypto.hmac_sha256_hex(c("last_name"), key).alias("last_name_hash"),
        text.generalize_age(c("age")).alias("age_bucket"),
        c("gender"),
        text.generalize_city(c("city")).alias("region"),
        c("state"),
        text.generalize_zip(c("zip_code")).alias("zip_prefix"),
        text.mask_ip(c("ip_address")).alias("ip_subnet"),
        text.mask_phone(c("phone")).alias("phone_suffix"),
        parse_iso_timestamp(c("created_at")).alias("created_at"),
        parse_iso_timestamp(c("last_login")).alias("last_login"),
        c("account_status"),
        c("subscription_tier"),
        to_money(c("lifetime_value")).alias("lifetime_value"),
        to_int(c("total_purchases")).alias("total_purchases"),
    )


def anonymize_events(events: DataFrame, key: str | bytes) -> DataFrame:
    """Raw clickstream rows to anonymized event rows that join to users by token.

    ``user_id`` becomes ``user_token``, ``session_id`` its digest and
    ``ip_address`` its subnet; times and numbers are typed.  Free text such as
    ``search_query`` passes unchanged.
    """
    c = F.col
    return events.select(
        c("event_id"),
        crypto.pseudonym(c("user_id"), key).alias("user_token"),
        c("event_type"),
        parse_iso_timestamp(c("timestamp")).alias("timestamp"),
        c("page_url"), c("referrer"), c("device_type"), c("browser"),
        crypto.hmac_sha256_hex(c("session_id"), key).alias("session_hash"),
        text.mask_ip(c("ip_address")).alias("ip_subnet"),
        c("search_query"), c("product_id"),
        to_int(c("quantity")).alias("quantity"),
        to_money(c("price")).alias("price"),
        c("video_id"),
        to_int(c("duration_seconds")).alias("duration_seconds"),
    )
