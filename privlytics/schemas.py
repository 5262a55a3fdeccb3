"""Declared schemas of the raw inputs and the stored tables.

Raw exports carry times as ISO text and numbers as long/double; the stored
tables carry typed columns.  Sources read with these schemas instead of
inferring one from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I, B = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(), T.BooleanType()
TS, DATE, BIN = T.TimestampType(), T.DateType(), T.BinaryType()
MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_USER_FIELDS = [
    ("user_id", S), ("email", S), ("first_name", S), ("last_name", S), ("age", L), ("gender", S),
    ("city", S), ("state", S), ("zip_code", S), ("ip_address", S), ("phone", S), ("created_at", S),
    ("last_login", S), ("account_status", S), ("subscription_tier", S), ("lifetime_value", D),
    ("total_purchases", L),
]
RAW_USERS = _struct(*RAW_USER_FIELDS)
USER_ARRIVALS = _struct(("arrival_seq", L), *RAW_USER_FIELDS)

RAW_EVENTS = _struct(
    ("event_id", S), ("user_id", S), ("event_type", S), ("timestamp", S), ("page_url", S), ("referrer", S),
    ("device_type", S), ("browser", S), ("session_id", S), ("ip_address", S), ("search_query", S),
    ("product_id", S), ("quantity", L), ("price", D), ("video_id", S), ("duration_seconds", L),
)

BROKER_MESSAGES = _struct(
    ("kafka_partition", I), ("kafka_offset", L), ("topic", S), ("broker_time", TS), ("msg_key", BIN), ("value", BIN),
)

# Some recorded topics number their partitions with longs.
LONG_PARTITION_MESSAGES = _struct(("kafka_partition", L), *[(f.name, f.dataType) for f in BROKER_MESSAGES.fields[1:]])

# Members of an event message; integers are read as long and narrowed later so
# that one oversized number only nulls its own column.
MESSAGE_JSON = _struct(
    ("event_id", S), ("user_id", S), ("event_type", S), ("timestamp", S), ("page_url", S), ("device_type", S),
    ("browser", S), ("ip_address", S), ("search_query", S), ("product_id", S), ("quantity", L), ("price", D),
    ("video_id", S), ("duration_seconds", L),
)

TOKEN_VAULT = _struct(("field", S), ("original_value", S), ("token", S), ("created_at", TS))

COLUMN_CATALOG = _struct(
    ("table_name", S), ("column_name", S), ("data_type", S), ("is_nullable", B), ("column_comment", S),
)

FIELD_POLICIES = _struct(
    ("dataset", S), ("field_name", S), ("pii_type", S), ("method", S), ("sensitivity", S), ("required", B),
    ("description", S),
)

AUDIT_LOG = _struct(
    ("event_type", S), ("user_id", S), ("table_name", S), ("operation", S), ("records_affected", I), ("performed_by", S),
    ("ip_address", S), ("timestamp", TS), ("details", T.MapType(S, S)),
)

ANONYMIZED_USERS = _struct(
    ("user_token", S), ("email_hash", S), ("first_name_hash", S), ("last_name_hash", S), ("age_bucket", S),
    ("gender", S), ("region", S), ("state", S), ("zip_prefix", S), ("ip_subnet", S), ("phone_suffix", S),
    ("created_at", TS), ("last_login", TS), ("account_status", S), ("subscription_tier", S),
    ("lifetime_value", MONEY), ("total_purchases", I),
)

INPUT_TABLES = {
    "user_profiles": RAW_USERS,
    "click_events": RAW_EVENTS,
    "event_messages": BROKER_MESSAGES,
    "user_arrivals": USER_ARRIVALS,
    "token_vault": TOKEN_VAULT,
    "column_catalog": COLUMN_CATALOG,
    "field_policies": FIELD_POLICIES,
}
