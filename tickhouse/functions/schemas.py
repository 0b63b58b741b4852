"""Schemas of every dataset the jobs read or write.

All fields are nullable: bad input is kept as nulls rather than dropped.
"""

import uuid

from pyspark.sql import types as T

# The JSON payload of one tick message, as the producer writes it.
TICK_PAYLOAD = T.StructType(
    [
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume_24h", T.DoubleType()),
    ]
)

# Ends a whole text when it is parsed. It is new in every process, so no text can hold it.
END_MARK = uuid.uuid4().hex

# The payload as parsed, beside the marker that ends a whole message.
TICK_PAYLOAD_FRAMED = T.StructType(TICK_PAYLOAD.fields + [T.StructField(END_MARK, T.BooleanType())])

# A topic message as a broker source delivers it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

BRONZE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

SILVER = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume_24h", T.DoubleType()),
        T.StructField("api_timestamp", T.TimestampType()),
        T.StructField("ingestion_timestamp", T.TimestampType()),
    ]
)

WINDOW = T.StructType(
    [T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())]
)

# Gold stores max before min; readers select min before max.
GOLD = T.StructType(
    [
        T.StructField("window", WINDOW),
        T.StructField("coin_id", T.StringType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
        T.StructField("min_price", T.DoubleType()),
    ]
)

# A landed response of the market-data poller.
SNAPSHOT = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

ALERT_LOG = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
        T.StructField("volatility", T.DoubleType()),
        T.StructField("window_start", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

RECEIPT = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("window_start", T.DoubleType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("delivered", T.BooleanType()),
    ]
)
