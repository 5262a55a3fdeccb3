"""Insert-if-absent loads that are safe to repeat.

A batch adds only rows whose key is new to the target; within the batch the
row with the smallest ordering value wins.  The choice per key is an
aggregate (``min_by``) with map-side combining, so a key repeated many times
never gathers in one task, and the anti join makes a repeated or resumed load
add nothing.  NULL keys compare equal to each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(batch: DataFrame, key: str, order_by: str) -> DataFrame:
    """The row with the smallest ``order_by`` for every ``key`` (NULL a key of its own)."""
    cols = [c for c in batch.columns if c != key]
    best = batch.groupBy(key).agg(F.min_by(F.struct(*cols), F.col(order_by)).alias("_row"))
    return best.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def rows_to_add(target: DataFrame, batch: DataFrame, key: str, order_by: str) -> DataFrame:
    """Batch rows to insert: first per key, and only keys absent from the target.

    The target is usually far larger than a batch, so it is first reduced to
    the keys the batch mentions (a semi join whose small side Spark can
    broadcast); only that reduced key set meets the batch in the anti join, so
    the target is shuffled only when the batch is too large to broadcast.
    """
    firsts = first_per_key(batch, key, order_by)
    batch_keys = firsts.select(F.col(key).alias("_batch_key"))
    target_keys = target.select(F.col(key).alias("_existing"))
    seen = target_keys.join(batch_keys, target_keys["_existing"].eqNullSafe(batch_keys["_batch_key"]),
                            "left_semi").distinct()
    return firsts.join(seen, firsts[key].eqNullSafe(seen["_existing"]), "left_anti")


def row_versions(stored: DataFrame, arriving: DataFrame, key: str, order: str) -> DataFrame:
    """``stored`` rows and the new versions that ``arriving`` rows make, with what replaced them.

    ``arriving`` has the columns of ``stored`` and a unique ``order``; rows without a ``key``
    are left out.  In that order, a row is a new version of its key unless it equals the
    arriving row before it or, for the key's first one, any stored row of the key; NULL
    equals NULL.  The result adds ``order`` (NULL for stored rows) and ``replaced_by``, the
    ``order`` of the key's next version (NULL while current).
    """
    columns = stored.columns
    row = F.struct(*columns)
    by_key = Window.partitionBy(key).orderBy(order)
    seen = arriving.where(F.col(key).isNotNull()).select(order, *columns).withColumn("_before", F.lag(row).over(by_key))
    later = seen.where(F.col("_before").isNotNull() & ~row.eqNullSafe(F.col("_before"))).drop("_before")
    known = stored.select(F.col(key).alias("_key"), row.alias("_stored"))
    first = seen.where(F.col("_before").isNull()).drop("_before").withColumn("_row", row)
    first = first.join(known, (F.col(key) == F.col("_key")) & F.col("_row").eqNullSafe(F.col("_stored")), "left_anti").drop("_row")
    new = first.unionByName(later).withColumn("replaced_by", F.lead(order).over(by_key))
    replaced = new.groupBy(F.col(key).alias("_key")).agg(F.min(order).alias("replaced_by"))
    kept = stored.join(replaced, F.col(key) == F.col("_key"), "left").select(
        *columns, F.lit(None).cast(arriving.schema[order].dataType).alias(order), "replaced_by")
    return kept.unionByName(new.select(*columns, order, "replaced_by"))
