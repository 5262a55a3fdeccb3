"""Broker message sources for Structured Streaming.

Messages always come out with the same columns, whatever the source:
``kafka_partition, kafka_offset, topic, broker_time, msg_key, value``.  A
Kafka topic is read from its earliest offsets; a folder of Parquet files with
those columns (a recorded topic) stands in for a broker in tests and replays.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from privlytics.schemas import BROKER_MESSAGES
from privlytics.sources.tables import table_path
from privlytics.sources.versions import hadoop_path

DEFAULT_TOPIC = "user-events"


@dataclass(frozen=True)
class KafkaTopic:
    bootstrap_servers: str
    topic: str = DEFAULT_TOPIC
    options: dict[str, str] = field(default_factory=dict)
    # Bounds each micro-batch, so a backlog is consumed in steps of known size.
    max_offsets_per_trigger: int | None = 10_000_000


@dataclass(frozen=True)
class RecordedTopic:
    """Parquet message files in ``folder``; ``file_glob`` selects them by name."""
    folder: str
    file_glob: str = "*.parquet"
    max_files_per_trigger: int | None = None
    schema: StructType = BROKER_MESSAGES


def message_stream(spark: SparkSession, source: KafkaTopic | RecordedTopic) -> DataFrame:
    """A streaming DataFrame of broker messages from the earliest offset."""
    if isinstance(source, KafkaTopic):
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", source.bootstrap_servers)
                  .option("subscribe", source.topic).option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "true"))
        if source.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(source.max_offsets_per_trigger))
        for k, v in source.options.items():
            reader = reader.option(k, v)
        raw = reader.load()
        return raw.select(
            F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"), "topic",
            F.col("timestamp").alias("broker_time"), F.col("key").alias("msg_key"), "value",
        )
    reader = spark.readStream.schema(source.schema).option("pathGlobFilter", source.file_glob)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(source.max_files_per_trigger))
    return reader.parquet(source.folder)


def recorded_table(spark: SparkSession, data_dir: str, name: str = "event_messages", schema: StructType = BROKER_MESSAGES) -> RecordedTopic:
    """The recorded topic stored as ``<data_dir>/<name>.parquet``, which is one file or a folder of part files."""
    path, fs = hadoop_path(spark, table_path(data_dir, name))
    if fs.getFileStatus(path).isDirectory():
        return RecordedTopic(folder=table_path(data_dir, name), file_glob="*", schema=schema)
    return RecordedTopic(folder=data_dir, file_glob=f"{name}.parquet", schema=schema)
