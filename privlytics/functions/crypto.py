"""Keyed digests, pseudonyms, random tokens and column encryption as Column expressions.

HMAC-SHA256 (RFC 2104) is built from Spark's ``sha2`` over binary
concatenations, so it runs inside whole-stage code generation with no Python
worker:  ``H(K xor opad || H(K xor ipad || text))``.  The pads are computed
once on the driver from the key; they appear in plans only as redacted
literals (see ``privlytics.session.REDACTION_REGEX``).
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_SIZE = 64  # SHA-256 block size in bytes
TOKEN_PREFIX = "tok_"
PSEUDONYM_HEX_DIGITS = 20


def _key_bytes(key: str | bytes) -> bytes:
    if isinstance(key, str):
        key = key.encode("utf-8")
    if not key:
        raise ValueError("an HMAC key must not be empty")
    return key


def hmac_pads(key: str | bytes) -> tuple[bytes, bytes]:
    """Inner and outer HMAC pads for ``key`` (hashed first when over one block)."""
    k = _key_bytes(key)
    if len(k) > BLOCK_SIZE:
        k = hashlib.sha256(k).digest()
    k = k.ljust(BLOCK_SIZE, b"\0")
    return bytes(b ^ 0x36 for b in k), bytes(b ^ 0x5C for b in k)


def blank_to_null(col: Column) -> Column:
    """NULL for NULL or empty text; transforms treat both as missing."""
    return F.nullif(col, F.lit(""))


def hmac_sha256_bytes(col: Column, key: str | bytes) -> Column:
    """Raw 32-byte HMAC-SHA256 of the UTF-8 bytes of a text column."""
    ipad, opad = hmac_pads(key)
    inner = F.unhex(F.sha2(F.concat(F.lit(ipad), F.encode(col, "UTF-8")), 256))
    return F.unhex(F.sha2(F.concat(F.lit(opad), inner), 256))


def hmac_sha256_hex(col: Column, key: str | bytes) -> Column:
    """HMAC-SHA256 as 64 lowercase hex digits; NULL or '' gives NULL.

    The exact text is hashed: no trimming, case folding or per-column salt, so
    equal text gives equal digests across columns and tables.
    """
    ipad, opad = hmac_pads(key)
    value = blank_to_null(col)
    inner = F.unhex(F.sha2(F.concat(F.lit(ipad), F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(opad), inner), 256)


def pseudonym(col: Column, key: str | bytes) -> Column:
    """Stable, joinable, irreversible token: ``tok_`` and 20 hex digits of the HMAC."""
    return F.concat(F.lit(TOKEN_PREFIX), F.substring(hmac_sha256_hex(col, key), 1, PSEUDONYM_HEX_DIGITS))


def keyed_unit_interval(key: str | bytes, *parts: Column) -> Column:
    """A number in [0, 1) from the HMAC of the parts, spread evenly over the interval.

    The parts are joined with a 0x1F separator, hashed, and the first 52 bits of
    the digest become the fraction; equal inputs give equal numbers, another key
    gives unrelated numbers.
    """
    joined = F.concat_ws("\u001f", *[p.cast("string") for p in parts])
    digest = hmac_sha256_hex(joined, key)
    bits = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return bits / F.lit(float(2**52))


def url_safe_token(raw16: Column) -> Column:
    """``tok_`` plus 22 URL-safe base64 characters of 16 bytes, without padding."""
    b64 = F.regexp_replace(F.base64(raw16), "=+$", "")
    return F.concat(F.lit(TOKEN_PREFIX), F.translate(b64, "+/", "-_"))


def new_minting_secret() -> bytes:
    """A one-off 32-byte secret for minting random vault tokens."""
    return secrets.token_bytes(32)


def minted_token(field: Column, value: Column, secret: bytes) -> Column:
    """A random-looking vault token for (field, value) under a one-off secret.

    Tokens are the first 16 bytes of HMAC(secret, field 0x00 value).  Given the
    secret they are reproducible, so a recomputed partition mints the same
    tokens; without the secret they reveal nothing about the value.
    """
    payload = F.concat(field, F.lit("\u0000"), value)
    return url_safe_token(F.substring(hmac_sha256_bytes(payload, secret), 1, 16))


def encrypt_text(col: Column, key: bytes) -> Column:
    """AES-GCM (authenticated) encryption of the UTF-8 text; NULL stays NULL."""
    _check_aes_key(key)
    return F.aes_encrypt(F.encode(col, "UTF-8"), F.lit(key), F.lit("GCM"))


def decrypt_text(col: Column, key: bytes) -> Column:
    """Inverse of :func:`encrypt_text`; a wrong key or damaged input gives NULL."""
    _check_aes_key(key)
    return F.decode(F.try_aes_decrypt(col, F.lit(key), F.lit("GCM")), "UTF-8")


def _check_aes_key(key: bytes) -> None:
    if not isinstance(key, (bytes, bytearray)) or len(key) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes")
