"""Discovery of personal data in catalogs and tables.

Profiling reads every row once: a single aggregation evaluates every value
rule on every column (``count_if`` per column and type, combined map-side),
then the one-row result is unpivoted.  Column names are schema metadata and
are matched with the same Column rules as catalog rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privlytics.functions import pii_rules as R


def pii_scan_catalog(catalog: DataFrame) -> DataFrame:
    """Columns of a warehouse catalog whose names suggest personal data.

    One row per distinct (table_name, column_name) with at least one hit;
    ``pii_types`` lists the hit types, sorted.
    """
    cols = catalog.select("table_name", "column_name").distinct()
    tagged = cols.withColumn("pii_types", R.name_types(F.col("column_name")))
    return tagged.filter(F.size("pii_types") > 0)


def pii_tag_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per row and listed column: the value and the types whose shape it matches."""
    pairs = ", ".join(f"'{c}', cast(`{c}` as string)" for c in cols)
    long = df.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, value)")
    return long.withColumn("pii_types", R.value_types(F.col("value")))


def pii_profile_columns(df: DataFrame) -> DataFrame:
    """Per column and type: whether the name hits and how many values match.

    Every row is scanned.  One row per (column, type) with a name hit or at least
    one matching value.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = []
    for i, (name, dtype) in enumerate(types.items()):
        text = R.as_text(F.col(f"`{name}`"), dtype)
        for t in sorted(R.VALUE_PATTERNS):
            aggs.append(F.count_if(R.value_hit(text, t)).alias(f"c{i}_{t}"))
    counts = df.agg(*aggs)
    stacked = ", ".join(
        f"'{name}', '{t}', c{i}_{t}" for i, name in enumerate(types) for t in sorted(R.VALUE_PATTERNS)
    )
    value_rows = counts.selectExpr(f"stack({len(types) * len(R.VALUE_PATTERNS)}, {stacked}) "
                                   "as (column_name, pii_type, value_matches)")
    name_pairs = ", ".join(f"'{name}', '{t}'" for name in types for t in sorted(R.NAME_KEYWORDS))
    name_rows = df.sparkSession.range(1).selectExpr(
        f"stack({len(types) * len(R.NAME_KEYWORDS)}, {name_pairs}) as (column_name, pii_type)"
    )
    name_rows = name_rows.select(
        "column_name", "pii_type",
        F.array_contains(R.name_types(F.col("column_name")), F.col("pii_type")).alias("name_hit"),
    )
    joined = name_rows.join(value_rows, ["column_name", "pii_type"], "full_outer")
    return joined.select(
        "column_name", "pii_type",
        F.coalesce(F.col("name_hit"), F.lit(False)).alias("name_hit"),
        F.coalesce(F.col("value_matches"), F.lit(0)).cast("bigint").alias("value_matches"),
    ).filter(F.col("name_hit") | (F.col("value_matches") > 0))


def pii_field_report(df: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Per column: the types found, the sensitivity level and whether to anonymize."""
    profile = profile if profile is not None else pii_profile_columns(df)
    found = profile.groupBy("column_name").agg(F.array_sort(F.collect_set("pii_type")).alias("found"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    report = names.join(found, "column_name", "left").select(
        "column_name", F.coalesce(F.col("found"), F.array().cast("array<string>")).alias("pii_types")
    )
    level = R.sensitivity(F.col("pii_types"))
    return report.select(
        "column_name", "pii_types", level.alias("sensitivity"),
        level.isin(*R.ANONYMIZE_LEVELS).alias("requires_anonymization"),
    )


def pii_report_summary(report: DataFrame) -> DataFrame:
    """Fields scanned, fields with personal data, and fields per level (zeros included)."""
    return report.agg(
        F.count(F.lit(1)).alias("total_fields"),
        F.count_if(F.size("pii_types") > 0).alias("pii_fields_detected"),
        *[F.count_if(F.col("sensitivity") == lv).alias(f"{lv.lower()}_fields") for lv in R.LEVELS],
    )


def policy_audit(report: DataFrame, policy: DataFrame) -> DataFrame:
    """What the data shows beside what the policy declares, per field.

    ``unprotected`` flags columns that need anonymizing but have no method.
    """
    p = policy.select(
        F.col("field_name"), F.col("pii_type").alias("declared_type"), F.col("method").alias("declared_method"),
        F.col("sensitivity").alias("declared_sensitivity"), F.lit(True).alias("_declared"),
    )
    r = report.select(
        F.col("column_name").alias("field_name"), F.col("pii_types").alias("detected_types"),
        F.col("sensitivity").alias("detected_sensitivity"), "requires_anonymization",
    )
    j = r.join(p, "field_name", "full_outer")
    return j.select(
        "field_name", "detected_types", "detected_sensitivity", "declared_type", "declared_method",
        "declared_sensitivity",
        F.coalesce(F.col("declared_sensitivity") == "HIGH", F.lit(False)).alias("high_declared"),
        (F.coalesce(F.col("requires_anonymization"), F.lit(False)) & F.col("declared_method").isNull())
        .alias("unprotected"),
    )


# --- personal data inside free text ----------------------------------------------

# Shapes searched for anywhere inside free text: an e-mail address, and a run
# of digits and phone punctuation that starts with a digit, "+" or "(", ends
# with a digit and holds at least MIN_PHONE_DIGITS digits.
EMBEDDED_EMAIL = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
EMBEDDED_PHONE = r"[+(]?[0-9][0-9 ().+-]{8,18}[0-9]"
MIN_PHONE_DIGITS = 10


def _phone_runs(col):
    runs = F.regexp_extract_all(col, F.lit(EMBEDDED_PHONE), 0)
    return F.filter(runs, lambda r: F.length(F.regexp_replace(r, "[^0-9]", "")) >= MIN_PHONE_DIGITS)


def embedded_pii_types(col: Column) -> Column:
    """Sorted types found anywhere inside a text: 'email', 'phone'."""
    email = F.when(F.coalesce(col.rlike(EMBEDDED_EMAIL), F.lit(False)), F.lit("email"))
    phone = F.when(F.coalesce(F.size(_phone_runs(col)) > 0, F.lit(False)), F.lit("phone"))
    return F.array_compact(F.array(email, phone))


def redact_free_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace e-mail addresses and phone numbers inside free text by '[email]' and '[phone]'."""
    def redact(c):
        no_mail = F.regexp_replace(c, EMBEDDED_EMAIL, "[email]")
        return F.aggregate(_phone_runs(no_mail), no_mail, lambda acc, run: F.replace(acc, run, F.lit("[phone]")))
    return df.select(*[redact(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def free_text_pii(df: DataFrame, cols: list[str], group_by: list[str]) -> DataFrame:
    """Rows whose free text holds personal data, per group, column and type."""
    pairs = ", ".join(f"'{c}', cast(`{c}` as string)" for c in cols)
    keys = ", ".join(f"`{k}`" for k in group_by)
    long = df.selectExpr(*([keys] if keys else []), f"stack({len(cols)}, {pairs}) as (column_name, text)")
    hits = long.select(*group_by, "column_name", F.explode(embedded_pii_types(F.col("text"))).alias("pii_type"))
    return hits.groupBy(*group_by, "column_name", "pii_type").agg(F.count(F.lit(1)).alias("rows"))
