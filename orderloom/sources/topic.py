"""The order topic, backed by Kafka or by a directory of Parquet files.

Both sources return the ``schemas.ORDER_MESSAGES`` schema, so jobs can use them interchangeably.
"""

from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, raise_error, unix_micros, when

from orderloom import schemas
from orderloom.errors import SettingsError
from orderloom.functions.clock import EPOCH, time_literal, wall_clock
from orderloom.sources import filesystem
from orderloom.sources.tables import Table

EARLIEST = "earliest"
LATEST = "latest"

_LOGIN_MODULE_PACKAGE = "org.apache.kafka.common.security"
_LOG_APPEND_TIME = 1
_TIMESTAMP_TYPE_ERROR = (
    "This job needs arrival times. Set the topic's message.timestamp.type to LogAppendTime,"
    " or set trust_sender_clocks."
)
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``start`` is the starting position for a job with no checkpoint: ``"earliest"``, ``"latest"``,
    per-partition offsets in Spark's JSON format, or an arrival time (UTC if timezone-naive).
    ``security_protocol`` defaults to ``SASL_SSL`` with credentials and to Kafka's default otherwise.
    See :func:`messages_from_kafka` for ``trust_sender_clocks``.
    """

    servers: str
    name: str = "orders"
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    security_protocol: str | None = None
    sasl_mechanism: str = "SCRAM-SHA-256"
    start: str | datetime = LATEST
    messages_per_batch: int | None = None
    messages_per_task: int = 1_000_000
    trust_sender_clocks: bool = False

    def connection_options(self) -> dict[str, str]:
        """Return the connector options shared by reads and writes."""
        options = {"kafka.bootstrap.servers": self.servers}
        if self.security_protocol is not None or self.username is not None:
            options["kafka.security.protocol"] = self.security_protocol or "SASL_SSL"
        if self.username is None:
            return options
        if self.password is None:
            raise SettingsError("The topic has a username but no password.")
        is_plain = self.sasl_mechanism == "PLAIN"
        module = "plain.PlainLoginModule" if is_plain else "scram.ScramLoginModule"
        credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
        return options | {
            "kafka.sasl.mechanism": self.sasl_mechanism,
            "kafka.sasl.jaas.config": f"{_LOGIN_MODULE_PACKAGE}.{module} required {credentials};",
        }

    def read_options(self) -> dict[str, str]:
        """Return the connector read options. Large partitions are split across multiple tasks."""
        options = self.connection_options() | {
            "subscribe": self.name,
            "maxRecordsPerPartition": str(self.messages_per_task),
        }
        if isinstance(self.start, datetime):
            start_utc = wall_clock(self.start, "UTC").replace(tzinfo=timezone.utc)
            options["startingTimestamp"] = str(int(start_utc.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = LATEST
        else:
            options["startingOffsets"] = self.start
        if self.messages_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return options

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently retained by the broker."""
        options = replace(self, start=EARLIEST, messages_per_batch=None).read_options()
        kafka_df = spark.read.format("kafka").options(**options).load()
        return messages_from_kafka(kafka_df, self.trust_sender_clocks)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        kafka_df = (
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )
        return messages_from_kafka(kafka_df, self.trust_sender_clocks)

    def publish(self, messages: DataFrame) -> None:
        """Publish the values without keys. Kafka assigns the partition, offset and arrival time.

        Delivery is at-least-once: a retried task resends its values, like any producer retry.
        """
        writer = messages.select("value").write.format("kafka")
        writer.options(**self.connection_options(), topic=self.name).save()


@dataclass(frozen=True)
class ParquetTopic:
    """A topic backed by an append-only Parquet directory or a single Parquet file.

    ``start`` is ``"earliest"`` or an arrival time (UTC if timezone-naive). Files are processed
    oldest first. If ``files_per_batch`` is unset, batch size scales with cluster parallelism.
    """

    path: str
    start: str | datetime = EARLIEST
    files_per_batch: int | None = None

    def __post_init__(self):
        if self.start != EARLIEST and not isinstance(self.start, datetime):
            raise SettingsError(
                f"A folder starts at {EARLIEST!r} or a time, not {self.start!r}."
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently stored messages from ``start`` onward."""
        return self._from_start(
            spark.read.schema(schemas.ORDER_MESSAGES).parquet(self.path)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        if not filesystem.exists(spark, self.path):
            raise SettingsError(f"There is no topic at {self.path}.")
        reader = spark.readStream.schema(schemas.ORDER_MESSAGES)
        if self.files_per_batch is None:
            batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
            reader.option("maxBytesPerTrigger", batch_bytes)
        else:
            reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Spark can stream a single file only if its path is a glob pattern.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return self._from_start(reader.parquet(f"{parent}{slash}{{{name}}}"))

    def publish(self, messages: DataFrame) -> None:
        """Append messages, preserving their producer-assigned partition, offset and arrival time."""
        Table(messages.sparkSession, self.path, schemas.ORDER_MESSAGES).append(messages)

    def _from_start(self, messages: DataFrame) -> DataFrame:
        if self.start == EARLIEST:
            return messages
        return messages.filter(
            col("arrived_at") >= time_literal(wall_clock(self.start, "UTC"))
        )


Topic = KafkaTopic | ParquetTopic


def messages_from_kafka(
    kafka_df: DataFrame, trust_sender_clocks: bool = False
) -> DataFrame:
    """Convert Kafka connector records to order messages with UTC arrival times.

    Unless the topic uses ``LogAppendTime``, timestamps come from the producer, where clock skew
    could close hourly windows early. Reading such a timestamp fails the job unless
    ``trust_sender_clocks`` is set.
    """
    arrived_at = time_literal(EPOCH) + unix_micros("timestamp") * expr(
        "INTERVAL 1 MICROSECOND"
    )
    if not trust_sender_clocks:
        broker_timestamp = when(col("timestampType") == _LOG_APPEND_TIME, arrived_at)
        arrived_at = broker_timestamp.otherwise(raise_error(lit(_TIMESTAMP_TYPE_ERROR)))
    return kafka_df.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        arrived_at.alias("arrived_at"),
        "key",
        "value",
    )


def _quote_jaas_value(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
