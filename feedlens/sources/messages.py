"""Broker messages: binary payloads with attributes.

A message is ``(message_id, publish_time, payload BINARY, attributes
ARRAY<STRUCT<key, value>>)``.  Payloads are decoded as UTF-8 with each invalid
byte sequence replaced by U+FFFD, so one bad byte never fails a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.schemas import TOPIC_MESSAGES_SCHEMA


def utf8_text(payload: Column | str) -> Column:
    """Binary payload as valid UTF-8 text (invalid bytes become U+FFFD)."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.make_valid_utf8(c.cast("string"))


def attribute_map(attributes: Column | str) -> Column:
    """Attribute list as a map; entries with a null key are skipped and a
    repeated key keeps its last value, so odd envelopes never fail a batch."""
    a = F.col(attributes) if isinstance(attributes, str) else attributes
    kept = F.filter(
        a,
        lambda e, i: e["key"].isNotNull()
        & ~F.exists(F.slice(a, i + 2, F.greatest(F.size(a), F.lit(1))), lambda x: x["key"] == e["key"]),
    )
    return F.coalesce(F.map_from_entries(kept), F.create_map().cast("map<string,string>"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """``(message_id, publish_time, value STRING, attributes MAP)`` per message."""
    return messages.select(
        "message_id",
        "publish_time",
        utf8_text("payload").alias("value"),
        attribute_map("attributes").alias("attributes"),
    )


def read_message_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None,
                        file_name: str | None = None) -> DataFrame:
    """Broker messages stored as Parquet files under ``path``, read as a stream."""
    reader = spark.readStream.schema(TOPIC_MESSAGES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(path)


def read_text_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A folder of text files, one message per line, read as a stream of ``value``."""
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.text(path)


def kafka_envelope(records: DataFrame) -> DataFrame:
    """Kafka records as broker messages.

    ``message_id`` is ``<topic>/<partition>/<offset>`` (unique per record,
    equal for a redelivered record), ``publish_time`` the record timestamp,
    ``payload`` the value bytes and ``attributes`` the record headers.
    Works on batch (``spark.read.format("kafka")``) and streaming
    (``spark.readStream.format("kafka")``) reads alike; the Kafka connector
    must be on the classpath.
    """
    headers = F.coalesce(F.col("headers"), F.array().cast("array<struct<key:string,value:binary>>"))
    return records.select(
        F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
        .alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.coalesce(F.col("value"), F.lit(b"").cast("binary")).alias("payload"),
        F.transform(headers, lambda h: F.struct(h["key"].alias("key"), utf8_text(h["value"]).alias("value")))
        .alias("attributes"),
    )


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """A Kafka topic read as a stream of broker messages (needs the connector)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("includeHeaders", "true"))
    for key, value in options.items():
        reader = reader.option(key, value)
    return kafka_envelope(reader.load())
