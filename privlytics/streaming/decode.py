"""Decoding of event messages: UTF-8 JSON objects to typed event rows.

Works on batch and streaming DataFrames alike.  A member that is absent, JSON
null or of the wrong JSON type gives NULL in its own column only; a value
that is not a JSON object (cut off, empty, ``null``, an array, plain text)
gives NULL in every decoded column.  No message is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from privlytics.functions.parse import parse_iso_timestamp
from privlytics.schemas import MESSAGE_JSON

EVENT_MEMBERS = ["event_id", "user_id", "event_type", "timestamp", "page_url", "device_type", "browser", "ip_address",
                 "search_query", "product_id", "quantity", "duration_seconds", "price", "video_id"]


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object, with nothing but white space around it.

    The parser stops at the end of the first value.  So the text is also read as the only
    element of an array and as the only member of an object; what follows a first object
    cannot close both.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.json_object_keys(text).isNotNull() & in_array & in_object


def parse_object(text: Column, schema: StructType) -> Column:
    """The members of a JSON object by ``schema``; NULL for any other text."""
    return F.when(is_json_object(text), F.from_json(text, schema, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages to (position, broker time, typed members, parsed event time, is_object), then the columns to ``keep``."""
    text = F.col("value").cast("string")
    m = messages.select("kafka_partition", "kafka_offset", "broker_time", parse_object(text, MESSAGE_JSON).alias("m"),
                        is_json_object(text).alias("is_object"), *keep)
    cols = []
    for name in ["event_id", "user_id", "event_type", "timestamp", "page_url", "device_type", "browser",
                 "ip_address", "search_query", "product_id"]:
        cols.append(F.col(f"m.{name}").alias(name))
    cols += [
        F.col("m.quantity").try_cast("int").alias("quantity"),
        F.col("m.price").alias("price"),
        F.col("m.video_id").alias("video_id"),
        F.col("m.duration_seconds").try_cast("int").alias("duration_seconds"),
    ]
    return m.select("kafka_partition", "kafka_offset", "broker_time", *cols,
                    parse_iso_timestamp(F.col("m.timestamp")).alias("event_time"),
                    F.coalesce(F.col("is_object"), F.lit(False)).alias("is_object"), *keep)


DECODED_COLUMNS = ["kafka_partition", "kafka_offset", "broker_time", "event_id", "user_id", "event_type", "timestamp",
                   "page_url", "device_type", "browser", "ip_address", "search_query", "product_id", "quantity",
                   "price", "video_id", "duration_seconds", "event_time"]


def decoded_events(messages: DataFrame) -> DataFrame:
    """Every message as a decoded row (unreadable ones as empty rows)."""
    return decode_messages(messages).select(*DECODED_COLUMNS)


def object_events(messages: DataFrame) -> DataFrame:
    """Decoded rows of the messages whose value is a JSON object."""
    return decode_messages(messages).filter(F.col("is_object")).select(*DECODED_COLUMNS)
