"""Test the Kafka and Parquet topic sources. All addresses and credentials are dummy values."""

from dataclasses import replace
from datetime import datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from orderloom.errors import SettingsError
from orderloom.schemas import ARRIVAL_ORDER
from orderloom.sources.topic import KafkaTopic, ParquetTopic, messages_from_kafka
from orderloom.streaming.replay import replay_by_arrival
from orderloom.streaming.runner import Progress, run_batches
from tests.helpers import (
    multiset,
    write_topic_batches,
    frame,
    make_message,
    make_order_payload,
    collect_multiset,
)


def test_kafka_topic_configures_sasl_and_defaults_to_latest_offset():
    topic = KafkaTopic("example.com:9092", username="shop", password='made"up\\')
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "example.com:9092",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "SCRAM-SHA-256",
        "kafka.sasl.jaas.config": (
            "org.apache.kafka.common.security.scram.ScramLoginModule required "
            r'username="shop" password="made\"up\\";'
        ),
        "subscribe": "orders",
        "startingOffsets": "latest",
        "maxRecordsPerPartition": "1000000",
    }
    assert "made" not in repr(topic)


def test_kafka_topic_starts_at_timestamp_without_authentication():
    start = datetime(1970, 1, 1, 8, 0, 1, tzinfo=ZoneInfo("Asia/Shanghai"))
    options = KafkaTopic(
        "example.com:9092", start=start, messages_per_batch=5
    ).read_options()
    assert (options["startingTimestamp"], options["maxOffsetsPerTrigger"]) == (
        "1000",
        "5",
    )
    assert not {"startingOffsets", "kafka.sasl.jaas.config"} & options.keys()


def test_kafka_records_convert_to_messages_with_utc_arrival_time(spark):
    records_df = spark.range(1).selectExpr(
        "binary(NULL) AS key",
        "binary('{}') AS value",
        "3 AS `partition`",
        "7L AS `offset`",
        "TIMESTAMP '2024-03-10 02:30:00.001Z' AS `timestamp`",
        "1 AS timestampType",
    )
    expected_df = frame(
        spark, "order_messages", [make_message(7, b"{}", "2024-03-10 02:30:00.001", 3)]
    )
    assert messages_from_kafka(records_df).dtypes == expected_df.dtypes
    assert collect_multiset(messages_from_kafka(records_df)) == collect_multiset(
        expected_df
    )

    create_time_df = records_df.withColumn("timestampType", lit(0))
    assert collect_multiset(messages_from_kafka(create_time_df), "value") == multiset(
        (b"{}",)
    )
    assert collect_multiset(
        messages_from_kafka(create_time_df, trust_sender_clocks=True)
    ) == collect_multiset(expected_df)
    with pytest.raises(SparkRuntimeException, match="LogAppendTime"):
        messages_from_kafka(create_time_df).collect()


def test_kafka_topic_supports_ssl_without_authentication():
    assert KafkaTopic(
        "example.com:9093", security_protocol="SSL"
    ).connection_options() == {
        "kafka.bootstrap.servers": "example.com:9093",
        "kafka.security.protocol": "SSL",
    }


def test_parquet_topic_starts_at_timestamp(spark, tmp_path):
    messages = [
        make_message(0, make_order_payload(), "2024-07-15 00:59:59"),
        make_message(1, make_order_payload(), "2024-07-15 01:00"),
    ]
    topic = replace(
        write_topic_batches(tmp_path, messages), start=datetime(2024, 7, 15, 1)
    )
    assert collect_multiset(topic.read(spark), "msg_offset") == multiset((1,))


def test_invalid_topic_settings_are_rejected(spark, tmp_path):
    with pytest.raises(SettingsError, match="no password"):
        KafkaTopic("example.com:9092", username="shop").read_options()
    with pytest.raises(SettingsError, match="'latest'"):
        ParquetTopic(str(tmp_path), start="latest")
    with pytest.raises(SettingsError, match="no topic"):
        ParquetTopic(f"{tmp_path}/misspelt").stream(spark)


def test_replay_delivers_all_messages_in_arrival_order(spark, awkward, tmp_path):
    def collect_arrivals(messages_df) -> list[tuple]:
        return sorted(collect_multiset(messages_df, *ARRIVAL_ORDER).elements())

    def record_batches(stream_df) -> None:
        stream_config = Progress(f"{tmp_path}/progress")
        run_batches(
            stream_df,
            lambda batch_df, _: batches.append(collect_arrivals(batch_df)),
            stream_config,
        )

    batches = []
    replay_by_arrival(
        awkward.order_messages(), record_batches, f"{tmp_path}/topic", batches=3
    )
    assert len(batches) == 3
    assert [arrival for batch in batches for arrival in batch] == collect_arrivals(
        awkward.order_messages()
    )
