"""Kafka sink (and source options) over SASL_SSL with SCRAM-SHA-256.

Needs the ``spark-sql-kafka-0-10`` package on the cluster. Messages are
keyless: only ``value`` (and the topic) is handed to the connector. The
connector sends from every task in parallel and fails the task, and thus
the job, when a send fails; a retried task sends its records again, so
delivery is at least once. The password only ever travels inside the JAAS
option handed to the connector; nothing here logs or prints it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SECURITY_PROTOCOL = "SASL_SSL"
SASL_MECHANISM = "SCRAM-SHA-256"
_LOGIN_MODULE = "org.apache.kafka.common.security.scram.ScramLoginModule"


def _jaas_quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


def kafka_options(brokers: str, username: str, password: str) -> dict[str, str]:
    """Connector options for an authenticated, encrypted connection."""
    jaas = f"{_LOGIN_MODULE} required username={_jaas_quote(username)} password={_jaas_quote(password)};"
    return {
        "kafka.bootstrap.servers": brokers,
        "kafka.security.protocol": SECURITY_PROTOCOL,
        "kafka.sasl.mechanism": SASL_MECHANISM,
        "kafka.sasl.jaas.config": jaas,
    }


def redacted(options: dict[str, str]) -> dict[str, str]:
    """Options safe to log: the JAAS line, which holds the password, is masked."""
    return {k: ("*****" if k.endswith("jaas.config") else v) for k, v in options.items()}


def kafka_frame(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """The frame the connector takes: ``topic`` and ``value`` as bytes, no key."""
    topic_col = F.lit(topic) if topic is not None else F.col("topic")
    return messages.select(topic_col.alias("topic"), F.col("value").cast("binary").alias("value"))


def publish(messages: DataFrame, topic: str, brokers: str, username: str, password: str) -> None:
    """Send every ``value`` to ``topic``; raises if any send fails."""
    writer = kafka_frame(messages, topic).write.format("kafka")
    for k, v in kafka_options(brokers, username, password).items():
        writer = writer.option(k, v)
    writer.save()


def publish_stream(
    messages: DataFrame,
    topic: str,
    brokers: str,
    username: str,
    password: str,
    checkpoint_dir: str,
    processing_time: str | None = None,
):
    """Streaming form of ``publish``; progress lives in ``checkpoint_dir``. Returns the query."""
    writer = kafka_frame(messages, topic).writeStream.format("kafka").option("checkpointLocation", checkpoint_dir)
    for k, v in kafka_options(brokers, username, password).items():
        writer = writer.option(k, v)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
