"""The sales topic, backed by Kafka (`kafka://host:port/name`) or Parquet with the same schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.defaults import TOPIC_PARTITIONS
from tillstream.session import configure
from tillstream.sources import files, tables

KAFKA_SCHEME = "kafka://"
# Maximum Kafka messages per micro-batch, unless overridden in the topic address.
KAFKA_BATCH_MESSAGES = 1_000_000_000


@dataclass
class FolderTopic:
    """A topic backed by Parquet files. Supports one producer at a time."""

    spark: SparkSession
    path: str
    partitions: int = TOPIC_PARTITIONS
    next_offset: int | None = None

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return tables.spread(self._scan(), "msg_offset")

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset, or resume from the query's checkpoint."""
        messages = tables.stream_parquet(self.spark, self.path, schemas.MESSAGES_SCHEMA)
        if files.is_file(self.spark, self.path):
            return tables.spread(messages, "msg_offset", self._scan())
        return messages

    def send(self, messages: DataFrame) -> int:
        """Append `msg_key` and `msg_value` rows and return the row count once all are written.

        Messages are hash-partitioned by key. Offsets increase across calls but are not contiguous.
        """
        if self.next_offset is None:
            self.next_offset = self._end_offset()
        offset = F.monotonically_increasing_id() + self.next_offset
        key_hash = F.xxhash64(F.expr("coalesce(msg_key, string(msg_offset))"))
        records = messages.withColumn("msg_offset", offset).withColumns(
            {
                "msg_partition": F.pmod(key_hash, F.lit(self.partitions)),
                "arrived_at": F.current_timestamp(),
            }
        )
        metrics = Observation()
        records = records.observe(
            metrics, F.count("*").alias("rows"), F.max("msg_offset").alias("last")
        )
        records.select(*schemas.MESSAGE_COLUMNS).write.mode("append").parquet(self.path)
        if metrics.get["rows"]:
            self.next_offset = metrics.get["last"] + 1
        return metrics.get["rows"]

    def _scan(self) -> DataFrame:
        return tables.read_parquet(self.spark, self.path, schemas.MESSAGES_SCHEMA)

    def _end_offset(self) -> int:
        if not files.exists(self.spark, self.path):
            return 0
        return self._scan().selectExpr("coalesce(max(msg_offset) + 1, 0)").first()[0]


@dataclass
class KafkaTopic:
    """A Kafka topic with the same interface as `FolderTopic`. Requires Spark's Kafka connector."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        reader = configure(self.spark).read.format("kafka")
        return self.to_messages(reader.options(**self.source_options()).load())

    def stream(self) -> DataFrame:
        reader = configure(self.spark).readStream.format("kafka")
        reader = reader.option("maxOffsetsPerTrigger", KAFKA_BATCH_MESSAGES)
        return self.to_messages(reader.options(**self.source_options()).load())

    def send(self, messages: DataFrame) -> int:
        metrics = Observation()
        records = messages.selectExpr("msg_key AS key", "msg_value AS value")
        writer = records.observe(metrics, F.count("*").alias("rows")).write.format(
            "kafka"
        )
        writer.option("kafka.bootstrap.servers", self.servers).save(
            topic=self.name, **self.options
        )
        return metrics.get["rows"]

    def source_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }

    @staticmethod
    def to_messages(records: DataFrame) -> DataFrame:
        """Map Kafka connector records to `schemas.MESSAGES_SCHEMA`."""
        return records.selectExpr(
            "`offset` AS msg_offset",
            "bigint(`partition`) AS msg_partition",
            "string(key) AS msg_key",
            "value AS msg_value",
            "`timestamp` AS arrived_at",
        )


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession, address: str, num_partitions: int = TOPIC_PARTITIONS
) -> Topic:
    """Open the topic at `address`. `num_partitions` is ignored for Kafka, where the broker sets it.

    A Kafka address may include connector options, such as `?kafka.security.protocol=SSL`.
    """
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, address, num_partitions)
    url = urlsplit(address)
    servers, name = url.netloc, url.path.strip("/")
    if not servers or not name:
        raise ValueError(f"A Kafka address has the form {KAFKA_SCHEME}host:port/topic")
    return KafkaTopic(spark, servers, name, dict(parse_qsl(url.query)))


def sales_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Open the Parquet copy of the sales topic in `data_dir`."""
    return FolderTopic(spark, tables.table_path(data_dir, "vendas_raw"))
