"""Rules that recognize personal data by column name and by value shape.

Name rules: a type hits when one of its keywords occurs anywhere in the
lower-cased column name (substring matching, so 'zipper_size' hits both
ip_address and zip_code; that is intended and documented).  Value rules: a
type hits when its pattern matches the whole value after stripping ASCII
whitespace.  Digits, letters and whitespace are ASCII classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords of each personal-data type, matched inside lower-cased column names.
NAME_KEYWORDS = {
    "ssn": ["ssn", "social_security"],
    "credit_card": ["credit_card", "cc_number", "card_number", "payment_card"],
    "date_of_birth": ["dob", "date_of_birth", "birth_date", "birthdate"],
    "email": ["mail"],
    "phone": ["phone", "mobile", "cell"],
    "ip_address": ["ip"],
    "name": ["name"],
    "address": ["address", "street", "city", "state", "country"],
    "zip_code": ["zip", "postal_code", "postcode"],
    "user_id": ["user_id", "userid", "customer_id", "account_id"],
}

# Whole-value shapes of the types that have one (ASCII classes; whitespace is
# tab, line feed, vertical tab, form feed, carriage return and space).
VALUE_PATTERNS = {
    "ssn": r"^[0-9]{3}-?[0-9]{2}-?[0-9]{4}\z",
    "credit_card": r"^[0-9]{4}[\t\n\x0B\f\r -]?[0-9]{4}[\t\n\x0B\f\r -]?[0-9]{4}[\t\n\x0B\f\r -]?[0-9]{4}\z",
    "email": r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z",
    "phone": r"^[0-9\t\n\x0B\f\r ()+.x-]{10,20}\z",
    "ip_address": r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z",
    "zip_code": r"^[0-9]{5}(-[0-9]{4})?\z",
}

# Sensitivity of each type; a column takes the highest level among its types.
TYPE_LEVELS = {
    "ssn": "HIGH", "credit_card": "HIGH", "date_of_birth": "HIGH",
    "email": "MEDIUM", "phone": "MEDIUM", "ip_address": "MEDIUM", "name": "MEDIUM", "address": "MEDIUM",
    "zip_code": "LOW", "user_id": "LOW",
}
LEVELS = ["HIGH", "MEDIUM", "LOW", "NONE"]
ANONYMIZE_LEVELS = ("HIGH", "MEDIUM")

ASCII_EDGE_SPACE = r"^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+\z"


def name_hit(col: Column, pii_type: str) -> Column:
    lowered = F.lower(col)
    hit = F.lit(False)
    for kw in NAME_KEYWORDS[pii_type]:
        hit = hit | F.contains(lowered, F.lit(kw))
    return hit


def name_types(col: Column) -> Column:
    """Sorted array of the types whose keywords occur in the lower-cased name."""
    hits = [F.when(name_hit(col, t), F.lit(t)) for t in sorted(NAME_KEYWORDS)]
    return F.array_compact(F.array(*hits))


def strip_ascii(col: Column) -> Column:
    return F.regexp_replace(col, ASCII_EDGE_SPACE, "")


def value_hit(col: Column, pii_type: str) -> Column:
    """True when the stripped text matches the type's whole-value shape; NULL never matches."""
    return F.coalesce(strip_ascii(col).rlike(VALUE_PATTERNS[pii_type]), F.lit(False))


def value_types(col: Column) -> Column:
    """Sorted array of the types whose shape the whole stripped value matches."""
    hits = [F.when(value_hit(col, t), F.lit(t)) for t in sorted(VALUE_PATTERNS)]
    return F.array_compact(F.array(*hits))


def sensitivity(types: Column) -> Column:
    """Highest level among an array of types, or NONE."""
    expr = None
    for level in LEVELS[:-1]:
        members = F.array(*[F.lit(t) for t, lv in TYPE_LEVELS.items() if lv == level])
        cond = F.arrays_overlap(types, members)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.otherwise(F.lit("NONE"))


def as_text(col: Column, data_type: str) -> Column:
    """A value as text; numbers in plain decimal form, doubles of 10^16 or more in exponent form."""
    if data_type in ("double", "float"):
        plain = F.regexp_replace(col.try_cast("decimal(38,10)").cast("string"), "0+$", "")
        plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
        small = (F.abs(col) < 1e-4) & (col != 0)
        return F.when((F.abs(col) < 1e16) & ~small, plain).otherwise(col.cast("string"))
    return col.cast("string")
