"""Reading input tables and writing stored tables.

Inputs are Parquet tables in one folder, one ``<name>.parquet`` each, read
with a declared schema so that no job depends on inference.  Stored tables are
Parquet folders (or catalog tables); "replace" keeps an existing catalog
table's definition by overwriting its rows instead of recreating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from privlytics.schemas import INPUT_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema."""
    schema = INPUT_TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet.  Rows of a partitioned write are rebalanced by the
    partition columns first: small partitions become one file each, and one that
    holds much of the table is split over several tasks."""
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, target: str) -> None:
    """Replace the rows of a stored table, keeping its definition.

    ``target`` is a catalog table name (``db.table``) or a Parquet path.  An
    existing catalog table is overwritten in place with ``insertInto``, which
    keeps its schema, properties and location; a missing one is created.
    """
    spark = df.sparkSession
    if "/" not in target and spark.catalog.tableExists(target):
        columns = [f.name for f in spark.table(target).schema.fields]
        df.select(*columns).write.insertInto(target, overwrite=True)
    elif "/" not in target:
        df.write.saveAsTable(target)
    else:
        df.write.mode("overwrite").parquet(target)


def append_table(df: DataFrame, target: str, partition_by: list[str] | None = None,
                 bucket_by: tuple[int, str] | None = None) -> None:
    """Append rows to a stored table (catalog name or Parquet path).

    ``bucket_by=(n, column)`` creates a new catalog table hashed into ``n``
    buckets by ``column`` and sorted within them; later joins on that column
    read it without shuffling it.  Appends keep an existing table's layout.
    """
    spark = df.sparkSession
    if "/" not in target:
        if spark.catalog.tableExists(target):
            columns = [f.name for f in spark.table(target).schema.fields]
            df.select(*columns).write.insertInto(target)
        else:
            writer = df.write.mode("append").format("parquet")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            if bucket_by:
                writer = writer.bucketBy(bucket_by[0], bucket_by[1]).sortBy(bucket_by[1])
            writer.saveAsTable(target)
    else:
        write_table(df, target, mode="append", partition_by=partition_by)


def read_stored(spark: SparkSession, target: str) -> DataFrame:
    """Read a stored table written by :func:`replace_table` or :func:`append_table`."""
    if "/" not in target:
        return spark.table(target)
    return spark.read.parquet(target)
