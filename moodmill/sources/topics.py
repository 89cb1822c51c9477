"""The message log between producer and consumer jobs, backed by Kafka or a directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.sources.filesystem import Location, published
from moodmill.sources.tables import SCHEMAS, stream_files

DEFAULT_TOPIC = "posts"
KAFKA_SCHEME = "kafka://"
# Roughly matches the number of messages in a file source micro-batch.
BATCH_MESSAGES_PER_CORE = 500_000


def select_topic(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Filter messages by topic. Topic names are case-sensitive."""
    return messages.filter(F.col("topic") == topic)


def encode_messages(posts: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Encode ``text`` as a UTF-8 message value with a null key."""
    return posts.withColumns(
        {
            "topic": F.lit(topic),
            "msg_key": F.lit(None).cast("binary"),
            "msg_value": F.col("text").cast("binary"),
        }
    ).drop("text")


@dataclass(frozen=True)
class FolderLog:
    """A message log backed by Parquet files. Each published batch is stored exactly once."""

    path: str
    files_per_batch: int | None = None

    def read_message_stream(
        self, spark: SparkSession, topic: str = DEFAULT_TOPIC
    ) -> DataFrame:
        """Read a topic as a stream, starting from the oldest file."""
        messages = stream_files(
            spark,
            self.path,
            SCHEMAS["messages"],
            self.files_per_batch,
            recursiveFileLookup="true",
        )
        return select_topic(messages, topic)

    def read_messages(self, spark: SparkSession, extra_fields: str = "") -> DataFrame:
        """Read all published messages, including any ``extra_fields`` written by the producer."""
        schema = ", ".join(filter(None, [SCHEMAS["messages"], extra_fields]))
        return spark.read.schema(schema).parquet(self.path, recursiveFileLookup=True)

    def create(self, spark: SparkSession) -> None:
        """Create the log directory so that a consumer can start before the first message."""
        Location(spark, self.path).make_folder()

    def write_messages(self, messages: DataFrame, batch_name: str) -> None:
        """Publish a batch unless one with the same name already exists."""
        spark = messages.sparkSession
        batch_path = f"{self.path}/{batch_name}"
        if not Location(spark, batch_path).exists():
            with published(spark, batch_path) as staging_path:
                messages.write.parquet(staging_path)


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed message log with at-least-once delivery. Requires Spark's Kafka connector.

    ``options`` are passed to the connector and override the defaults in ``source_options``.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def sink_options(self) -> dict[str, str]:
        """Return the connector options for connecting to the brokers."""
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def source_options(self, topic: str, cores: int) -> dict[str, str]:
        """Return options that start a new stream at the earliest offsets and limit batch size."""
        return {
            "subscribe": topic,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(BATCH_MESSAGES_PER_CORE * cores),
            **self.sink_options(),
        }

    def read_message_stream(
        self, spark: SparkSession, topic: str = DEFAULT_TOPIC
    ) -> DataFrame:
        """Read a topic as a stream."""
        options = self.source_options(topic, spark.sparkContext.defaultParallelism)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def create(self, spark: SparkSession) -> None:
        """Do nothing, since topics are created on the brokers."""

    def write_messages(self, messages: DataFrame, batch_name: str) -> None:
        """Publish a batch. Messages are timestamped at send time."""
        writer = to_kafka_records(messages, batch_name).write.format("kafka")
        writer.options(**self.sink_options()).save()


MessageLog = FolderLog | KafkaLog


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the ``messages`` table schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("long").alias("shard_id"),
        "topic",
        F.col("timestamp").alias("ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame, batch_name: str) -> DataFrame:
    """Convert messages to Kafka sink records, with a batch name header for tracing resends."""
    header = F.struct(
        F.lit("batch").alias("key"), F.lit(batch_name).cast("binary").alias("value")
    )
    return messages.select(
        "topic",
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.array(header).alias("headers"),
    )


def open_log(uri: str) -> MessageLog:
    """Open the log at ``kafka://host:port[,host:port][?option=value&...]`` or a directory path."""
    if uri.startswith(KAFKA_SCHEME):
        servers, _, query_string = uri.removeprefix(KAFKA_SCHEME).partition("?")
        return KafkaLog(servers, dict(parse_qsl(query_string)))
    return FolderLog(uri)
