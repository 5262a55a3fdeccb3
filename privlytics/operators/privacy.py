"""Formal privacy operators: k-anonymity (Sweeney, 2002) and differentially
private counts with the Laplace mechanism (Dwork et al., 2006).

Group sizes are distinct-person counts computed in two stages (rows per
group and person, then persons per group), so a group holding a large share
of all rows is still spread over many tasks.  The per-group verdicts are one
row per quasi-identifier group and join back with null-safe keys; adaptive
execution broadcasts them when their measured size is small and otherwise
splits skewed partitions of the sort-merge join.
"""

from __future__ import annotations

import math
import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from privlytics.functions.crypto import blank_to_null, keyed_unit_interval
from privlytics.functions.text import generalize_age, generalize_city, generalize_zip

QUASI_IDENTIFIERS = ["age_bucket", "gender", "region", "zip_prefix"]


def quasi_identifier_groups(df: DataFrame, quasi_ids: list[str], person_col: str, k: int) -> DataFrame:
    """Per quasi-identifier group (NULL a value): rows, distinct persons and ``below_k``."""
    per_person = df.groupBy(*quasi_ids, person_col).agg(F.count(F.lit(1)).alias("_n"))
    groups = per_person.groupBy(*quasi_ids).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(person_col).cast("bigint").alias("distinct_users"),
    )
    return groups.withColumn("below_k", F.col("distinct_users") < k)


def enforce_k_anonymity(df: DataFrame, quasi_ids: list[str], k: int, person_col: str = "user_token") -> DataFrame:
    """Keep every row whose quasi-identifier group holds at least ``k`` distinct persons."""
    keep = quasi_identifier_groups(df, quasi_ids, person_col, k).filter(~F.col("below_k")).select(*quasi_ids)
    cond = [df[c].eqNullSafe(keep[c]) for c in quasi_ids]
    return df.join(keep, cond, "left_semi")


def _laplace(u01: F.Column, scale: float) -> F.Column:
    """Laplace(0, scale) noise from a uniform number in [0, 1) by inverse CDF."""
    centered = u01 - F.lit(0.5)
    tail = F.greatest(F.lit(1.0) - F.abs(centered) * 2.0, F.lit(1e-300))
    return F.lit(-scale) * F.signum(centered) * F.log(tail)


OTHER_GROUP = "(other)"


def private_counts(
    df: DataFrame, group_col: str, groups: list[str], user_col: str, epsilon: float, max_rows: int,
    seed: bytes | None = None,
) -> DataFrame:
    """Differentially private row counts per group of a public list.

    Each user contributes at most ``max_rows`` rows in total: rows are first
    counted per (user, group) with map-side combining, then a user's groups
    are taken in a keyed random order and clipped so their sum stays within
    the bound.  Laplace noise of scale ``max_rows / epsilon`` is added to each
    public group's count (absent groups count 0), so every release is
    ``epsilon``-differentially private.  Each release needs a fresh secret
    ``seed``; without one, a random seed is drawn.  Rows of any other group, or of
    none, are counted together as ``OTHER_GROUP``, which reveals no name outside the
    public list; noisy counts are rounded and floored at 0.
    """
    if epsilon <= 0 or max_rows < 1:
        raise ValueError("epsilon must be positive and max_rows at least 1")
    seed = seed or secrets.token_bytes(32)
    public = df.sparkSession.createDataFrame([(g,) for g in [*groups, OTHER_GROUP]], f"{group_col} string")
    group = F.when(F.col(group_col).isin(groups), F.col(group_col)).otherwise(OTHER_GROUP)
    rows = df.filter(F.col(user_col).isNotNull()).select(user_col, group.alias(group_col))
    per_pair = rows.groupBy(user_col, group_col).agg(F.count(F.lit(1)).alias("n"))
    order = keyed_unit_interval(seed, F.col(user_col), F.col(group_col))
    # A user's pairs number at most len(groups) + 1, a public and bounded list.
    w = Window.partitionBy(user_col).orderBy(order, group_col).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(w), F.lit(0))
    clipped = per_pair.withColumn("kept", F.least(F.col("n"), F.greatest(F.lit(max_rows) - before, F.lit(0))))
    totals = clipped.groupBy(group_col).agg(F.sum("kept").alias("clipped_count"))
    out = public.join(F.broadcast(totals), group_col, "left").withColumn(
        "clipped_count", F.coalesce(F.col("clipped_count"), F.lit(0)).cast("bigint")
    )
    noise = _laplace(keyed_unit_interval(seed, F.lit("noise"), F.col(group_col)), max_rows / epsilon)
    return out.select(
        group_col,
        F.greatest(F.round(F.col("clipped_count") + noise), F.lit(0.0)).cast("bigint").alias("noisy_count"),
        F.lit(float(epsilon)).alias("epsilon"),
        F.lit(int(max_rows)).alias("max_rows_per_user"),
        F.lit(float(max_rows / epsilon)).alias("noise_scale"),
    )


def laplace_quantile(scale: float, p: float) -> float:
    """Noise magnitude not exceeded with probability ``p`` (for tests and reports)."""
    return -scale * math.log(1.0 - p)


LEVELS = ["age_level", "zip_level", "city_level", "gender_level"]
# Each row becomes one for every combination of levels, which a task groups in memory.
LIFTED_ROWS_PER_TASK = 20_000


def k_anonymity_search(users: DataFrame, k: int = 5, limit: float = 0.05) -> DataFrame:
    """Every combination of generalization levels of age, ZIP code, city and gender, and what it leaves exposed.

    Level 0 keeps a value, the last level leaves it out, and levels between
    generalize it.  A combination is ``sufficient`` if at most ``limit`` of all
    rows lie in groups of fewer than ``k`` distinct users, and ``minimal`` if no
    other sufficient one generalizes less.  An empty table gives no rows.

    Users whose rows agree are counted per combination of values before the
    levels multiply the rows; only users with differing rows keep their ids.
    The rows of ``users`` are counted first, to deal them out over enough tasks.
    """
    tasks = math.ceil(users.count() / LIFTED_ROWS_PER_TASK) or 1
    values = ["age", "zip_code", "city", "gender"]
    per_user = users.select("user_id", "age", *[blank_to_null(F.col(c)).alias(c) for c in values[1:]]).groupBy(
        "user_id", *values).agg(F.count(F.lit(1)).alias("rows"))
    versions = per_user.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
    agreed = versions.filter("_versions = 1").groupBy(*values).agg(F.count("user_id").alias("people"), F.sum("rows").alias("rows"))
    differing = versions.filter("_versions > 1").select(*values, F.lit(0).alias("people"), "rows", "user_id")
    lifted = agreed.withColumn("user_id", F.lit(None).cast("string")).unionByName(differing).repartition(tasks, *values)
    ladders = {
        "age": [F.col("age").cast("string"), generalize_age(F.col("age"))],
        "zip_code": [F.col("zip_code"), generalize_zip(F.col("zip_code"))],
        "city": [F.col("city"), generalize_city(F.col("city"))],
        "gender": [F.col("gender")],
    }
    for name, steps in ladders.items():
        rungs = [F.struct(F.lit(i).alias("level"), v.alias("value")) for i, v in enumerate([*steps, F.lit(None).cast("string")])]
        lifted = lifted.withColumn(name, F.explode(F.array(*rungs)))
    # A user with several versions counts once in each group that holds any of them.
    groups = lifted.groupBy(*values, "user_id").agg(F.sum("people").alias("people"), F.sum("rows").alias("rows")).groupBy(*values).agg(
        F.sum(F.col("people") + F.col("user_id").isNotNull().cast("int")).alias("people"), F.sum("rows").alias("rows"))
    exposed = F.coalesce(F.sum(F.when(F.col("people") < k, F.col("rows"))), F.lit(0))
    tried = groups.groupBy(*[F.col(f"{v}.level").alias(level) for v, level in zip(values, LEVELS)]).agg(
        F.count(F.lit(1)).alias("groups"), F.min("people").alias("smallest_group"), exposed.alias("rows_below_k"),
        (exposed <= limit * F.sum("rows")).alias("sufficient"))
    # One row per combination of levels is left, so one window may hold them all.
    good = F.collect_list(F.when(F.col("sufficient"), F.struct(*LEVELS))).over(Window.partitionBy(F.lit(0)))

    def lower(other):
        no_higher = [other[c] <= F.col(c) for c in LEVELS]
        some_lower = sum(other[c] for c in LEVELS) < sum(F.col(c) for c in LEVELS)
        return no_higher[0] & no_higher[1] & no_higher[2] & no_higher[3] & some_lower

    return tried.withColumn("_good", good).withColumn("minimal", F.col("sufficient") & ~F.exists("_good", lower)).drop("_good")
