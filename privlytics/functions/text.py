"""Masking and generalization rules as native Column expressions.

Every rule maps NULL and empty text to NULL and is otherwise total: no input
raises, so the rules can run over dirty exports without a Python worker.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from privlytics.functions.crypto import blank_to_null

# Cities generalized to a region; lookups are exact and case-sensitive, and any
# other city becomes OTHER_REGION.
CITY_REGIONS = {
    "Midwest": ["Chicago", "Denver"],
    "Northeast": ["Boston", "New York", "Philadelphia"],
    "Southwest": ["Austin", "Dallas", "Houston", "Phoenix", "San Antonio"],
    "West": ["Los Angeles", "Portland", "San Diego", "San Francisco", "San Jose", "Seattle"],
}
OTHER_REGION = "Other"

# Age buckets as (label, lowest age); everything below 18 is "0-17".
AGE_BUCKETS = [("18-24", 18), ("25-34", 25), ("35-44", 35), ("45-54", 45), ("55-64", 55), ("65+", 65)]
YOUNGEST_BUCKET = "0-17"


def ascii_digits(col: Column) -> Column:
    """The ASCII digits 0-9 of the text, in order."""
    return F.regexp_replace(col, "[^0-9]", "")


def mask_email(col: Column) -> Column:
    """First character of the local part, stars, then '@' and the domain.

    Splits at the first '@'; the local part keeps its first character followed
    by max(1, length - 1) stars.  An empty local part gives '*'.  Text without
    '@' is returned unchanged.
    """
    value = blank_to_null(col)
    at = F.instr(value, "@")
    local = F.substring_index(value, "@", 1)
    domain = value.substr(at, F.length(value))  # '@' and everything after it
    stars = F.repeat(F.lit("*"), F.greatest(F.lit(1), F.length(local) - 1))
    masked_local = F.when(F.length(local) == 0, F.lit("*")).otherwise(F.concat(F.substring(local, 1, 1), stars))
    return F.when(at == 0, value).otherwise(F.concat(masked_local, domain))


def mask_phone(col: Column) -> Column:
    """'***-***-' and the last four digits (extensions count); '***' below four digits."""
    value = blank_to_null(col)
    digits = ascii_digits(value)
    return F.when(value.isNull(), F.lit(None).cast("string")).when(
        F.length(digits) >= 4, F.concat(F.lit("***-***-"), F.substring(digits, -4, 4))
    ).otherwise(F.lit("***"))


def mask_ip(col: Column) -> Column:
    """With exactly four dot-separated parts the last becomes '0'; other text is unchanged."""
    value = blank_to_null(col)
    four_parts = F.size(F.split(value, r"\.", -1)) == 4
    return F.when(four_parts, F.concat(F.substring_index(value, ".", 3), F.lit(".0"))).otherwise(value)


def generalize_zip(col: Column) -> Column:
    """First three digits and '**'; '***' with fewer than three digits."""
    value = blank_to_null(col)
    digits = ascii_digits(value)
    return F.when(value.isNull(), F.lit(None).cast("string")).when(
        F.length(digits) >= 3, F.concat(F.substring(digits, 1, 3), F.lit("**"))
    ).otherwise(F.lit("***"))


def city_region_map() -> Column:
    pairs = [(F.lit(city), F.lit(region)) for region, cities in CITY_REGIONS.items() for city in cities]
    return F.create_map(*chain.from_iterable(pairs))


def generalize_city(col: Column) -> Column:
    """Region of a known city by exact lookup, else 'Other'."""
    value = blank_to_null(col)
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.try_element_at(city_region_map(), value), F.lit(OTHER_REGION))
    )


def generalize_age(col: Column) -> Column:
    """Fixed age buckets; ages below 18, zero and negatives included, give '0-17'."""
    age = col.cast("bigint")
    expr = F.when(age.isNull(), F.lit(None).cast("string"))
    for label, low in reversed(AGE_BUCKETS):
        expr = expr.when(age >= low, F.lit(label))
    return expr.otherwise(F.lit(YOUNGEST_BUCKET))
