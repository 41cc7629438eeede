"""Serialize records as keyed JSON messages and deliver them to Kafka through an outbox.

Each job run writes one complete outbox to the job's store, superseding the previous one. Only the latest outbox can
be pending delivery and it holds one message per record, so a stale value is never sent after a newer one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.folders import exists, touch
from tapledger.sinks.versions import list_complete_versions, new_version

KAFKA = "kafka"

_DELIVERED_MARKER = "_DELIVERED"

# By default, Spark omits null fields and truncates timestamps to milliseconds.
JSON_FORMAT = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_messages(
    records_df: DataFrame, topic: str, key_column: str, **extra_columns: str
) -> DataFrame:
    """Build one message per record with ``topic``, ``message_key``, ``oper_id``, any extra columns, and ``value``.

    The value is a JSON object of all the record's columns. ``extra_columns`` maps output names to input columns.
    """
    return records_df.select(
        F.lit(topic).alias("topic"),
        F.col(key_column).cast("string").alias("message_key"),
        "oper_id",
        *[F.col(column).alias(name) for name, column in extra_columns.items()],
        F.to_json(F.struct("*"), JSON_FORMAT).alias("value"),
    )


def write_outbox(messages_df: DataFrame, store: str) -> str:
    """Write the store's next outbox, partitioned by topic, and return its path. It is visible only once complete."""
    with new_version(messages_df.sparkSession, store, "outbox") as folder:
        messages_df.write.partitionBy("topic").parquet(folder.path)
    return folder.path


def find_undelivered_outbox(spark: SparkSession, store: str) -> str | None:
    """Return the path of the store's latest outbox if it is undelivered, otherwise ``None``."""
    latest_paths = [
        version.path for version in list_complete_versions(spark, store)[-1:]
    ]
    return next(
        (
            path
            for path in latest_paths
            if not exists(spark, f"{path}/{_DELIVERED_MARKER}")
        ),
        None,
    )


def mark_delivered(spark: SparkSession, outbox_path: str) -> None:
    """Record that all messages in an outbox have been sent."""
    touch(spark, f"{outbox_path}/{_DELIVERED_MARKER}")


def send_to_kafka(
    messages_df: DataFrame, bootstrap_servers: str, connector: str = KAFKA
) -> None:
    """Send messages to their topics with at-least-once delivery. Keys and values are UTF-8 encoded.

    ``connector`` is Spark's Kafka connector, which must be on the classpath, or any compatible data source.
    """
    kafka_df = messages_df.select(
        "topic",
        F.col("message_key").cast("binary").alias("key"),
        F.col("value").cast("binary"),
    )
    kafka_df.write.format(connector).option(
        "kafka.bootstrap.servers", bootstrap_servers
    ).save(mode="append")
