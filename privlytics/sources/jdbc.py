"""Database tables through Spark's JDBC data source.

Reads are split into parallel range scans when a numeric or date partition
column and bounds are given; writes batch their inserts.  Replacing an
aggregate table truncates it instead of dropping it, so its constraints,
indexes and grants survive.  A JDBC driver for the database must be on the
cluster's class path.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Connection:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def properties(self) -> dict[str, str]:
        props = dict(self.options)
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver is not None:
            props["driver"] = self.driver
        return props


def scan_jdbc(
    spark: SparkSession, conn: Connection, table: str, columns: list[str] | None = None,
    partition_column: str | None = None, lower_bound: int | str | None = None, upper_bound: int | str | None = None,
    num_partitions: int = 8, fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table, whole or projected; projections and filters are pushed to the database."""
    reader = spark.read.format("jdbc").option("url", conn.url).option("dbtable", table).option(
        "fetchsize", str(fetch_size))
    for k, v in conn.properties().items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    df = reader.load()
    return df.select(*columns) if columns else df


def sink_jdbc_append(df: DataFrame, conn: Connection, table: str, batch_size: int = 10_000) -> None:
    """Append rows.  Not idempotent: pair it with an anti join against the target
    (see :func:`privlytics.operators.loads.rows_to_add`) for retry-safe loads."""
    df.write.mode("append").option("batchsize", str(batch_size)).jdbc(conn.url, table, properties=conn.properties())


def sink_jdbc_overwrite(df: DataFrame, conn: Connection, table: str, batch_size: int = 10_000) -> None:
    """Replace an aggregate table's rows, truncating instead of recreating it."""
    (df.write.mode("overwrite").option("truncate", "true").option("batchsize", str(batch_size))
     .jdbc(conn.url, table, properties=conn.properties()))
