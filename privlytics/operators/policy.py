"""Field policies: per field, the personal-data type, method and sensitivity.

A policy is configuration, a few rows per dataset, so it is read once on the
driver and turned into one ``select`` over the data.  Datasets are chosen by
name explicitly; an unknown dataset has an empty policy, never another one.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privlytics.operators.anonymize import column_rule, noise_factor

PII_TYPE_NAMES = frozenset({
    "ssn", "credit_card", "date_of_birth", "email", "phone", "ip_address", "name", "address", "zip_code", "user_id",
})


@dataclass(frozen=True)
class FieldRule:
    dataset: str
    field_name: str
    pii_type: str | None
    method: str | None
    sensitivity: str
    required: bool
    description: str = ""


def load_policy(policies: DataFrame, dataset: str, columns: Iterable[str]) -> list[FieldRule]:
    """The rules of one dataset for the given ``columns`` from a field-policy table.

    Only rules that name one of the columns are read to the driver, so their
    number follows the table's width whatever else the policy table holds.
    """
    rows = policies.filter((F.col("dataset") == dataset) & F.col("field_name").isin(list(columns))).distinct().collect()
    seen: dict[str, FieldRule] = {}
    for r in rows:
        seen[r["field_name"]] = FieldRule(
            r["dataset"], r["field_name"], r["pii_type"], r["method"], r["sensitivity"], bool(r["required"]),
            r["description"] or "",
        )
    return sorted(seen.values(), key=lambda rule: rule.field_name)


def apply_policy(df: DataFrame, rules: Iterable[FieldRule], key: str | bytes, id_col: str | None = None) -> DataFrame:
    """Rewrite every column exactly as its rule declares; other columns pass.

    ``tokenize`` gives the keyed pseudonym, ``hash`` the digest, ``mask`` and
    ``generalize`` follow the field's type, ``suppress`` nulls the column and
    ``noise`` perturbs it (needs ``id_col``).  A NULL method keeps the column.
    """
    by_field = {r.field_name: r for r in rules}
    types = {f.name: f.dataType for f in df.schema.fields}
    out: list[Column] = []
    for name in df.columns:
        rule = by_field.get(name)
        if rule is None or rule.method is None:
            out.append(F.col(name))
        elif rule.method == "suppress":
            out.append(F.lit(None).cast(types[name]).alias(name))
        elif rule.method == "noise":
            if id_col is None:
                raise ValueError("method 'noise' needs id_col")
            out.append((F.col(name).cast("double") * noise_factor(key, F.col(id_col), name, 0.05)).alias(name))
        else:
            out.append(column_rule(effective_type(rule), rule.method, key)(F.col(name)).alias(name))
    return df.select(*out)


def effective_type(rule: FieldRule) -> str | None:
    """The rule's type; a rule without one whose field is named after a type
    (``ip_address``, ``phone``...) takes that type."""
    if rule.pii_type:
        return rule.pii_type
    return rule.field_name if rule.field_name in PII_TYPE_NAMES else None
