"""Text exports: JSON Lines and CSV, written and read back losslessly.

Readers always take a declared schema; inference would scan the whole input
and guess types from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV writes NULL as an unquoted empty field and '' as a quoted one ("").  The
# reader maps unquoted empty fields to this marker and then to NULL, so NULL
# and '' stay apart.  A field whose text is exactly this marker would read
# back as NULL.
CSV_NULL_MARKER = "\u0000"
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
}


def scan_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines with a declared schema; absent members become NULL."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def write_jsonl(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per line, members named as the columns, NULL members left out."""
    df.write.mode(mode).option("ignoreNullFields", "true").option("encoding", "UTF-8").json(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with one header row, columns in table order, quotes doubled inside quoted fields."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("nullValue", "").option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
            .option("nullValue", CSV_NULL_MARKER).option("emptyValue", "").option("mode", "FAILFAST").csv(path))
