"""Tests for outbox delivery, using a fake data source with the Kafka connector's interface instead of a broker."""

import json
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from tapledger.examples import republish_extract_example
from tapledger.operators.transfers.republishing import deliver_outbox
from tests.support import run_job, values


@pytest.fixture
def broker(spark, tmp_path) -> Path:
    """Register the fake ``folder_broker`` connector, which treats the server address as its output directory."""

    class FolderWriter(DataSourceWriter):
        def __init__(self, folder: str) -> None:
            self.folder = folder

        def write(self, rows):
            records = [
                (topic, None if key is None else key.decode(), value.decode())
                for topic, key, value in rows
            ]
            Path(self.folder, f"{uuid.uuid4().hex}.json").write_text(
                json.dumps(records)
            )
            return WriterCommitMessage()

    class FolderBroker(DataSource):
        @classmethod
        def name(cls) -> str:
            return "folder_broker"

        def writer(self, schema, overwrite):
            if (
                overwrite
                or schema.simpleString()
                != "struct<topic:string,key:binary,value:binary>"
            ):
                raise ValueError(
                    "a topic takes only appended records of topic, key and value"
                )
            return FolderWriter(self.options["kafka.bootstrap.servers"])

    spark.dataSource.register(FolderBroker)
    return tmp_path / "broker"


def read_broker_messages(broker_dir: Path) -> Counter:
    return Counter(
        tuple(record)
        for path in broker_dir.glob("*.json")
        for record in json.loads(path.read_text())
    )


def test_outbox_delivers_each_message_once_after_broker_recovers(
    spark, awkward, broker, out
):
    messages_df, summary = run_job(republish_extract_example, spark, awkward, out=out)

    def deliver():
        return deliver_outbox(
            spark, summary["store"], servers=str(broker), connector="folder_broker"
        )

    with pytest.raises(Exception, match="No such file or directory"):
        deliver()
    broker.mkdir()
    topic_counts = dict(values(deliver()))
    assert read_broker_messages(broker) == Counter(
        values(messages_df, "topic", "message_key", "value")
    )
    assert (
        len(topic_counts) > 5
        and sum(topic_counts.values()) == read_broker_messages(broker).total()
    )
    assert all(
        json.loads(value)["uuid"] == key
        for topic, key, value in read_broker_messages(broker)
        if topic == "authtxs"
    )
    assert deliver().isEmpty() and read_broker_messages(broker).total() == sum(
        topic_counts.values()
    )
