"""Test how jobs use the Kafka and Elasticsearch connectors, with fake data sources in their place."""

import datetime as dt
import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.live import LiveJobHarness, delete_last_commit
from tests.shops import make_message, signup_line, write_shop
from tillwatch.catalog import LIVE_JOBS
from tillwatch.plans.nightly.reports import publish_registrations
from tillwatch.sinks.search_index import SearchIndex
from tillwatch.sources.feeds import Subscription
from tillwatch.sources.warehouse import read_feed
from tillwatch.streaming.runner import LiveSettings, run


@pytest.fixture(scope="module", autouse=True)
def stand_ins(spark):
    class FakeKafkaSource(DataSource, SimpleDataSourceStreamReader):
        """Emit a single record whose value is the reader options serialized as JSON."""

        @classmethod
        def name(cls):
            return "broker"

        def schema(self):
            return "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"

        def simpleStreamReader(self, schema):
            return self

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, {"offset": 1}), {"offset": 1}

        def readBetweenOffsets(self, start, end):
            record = (
                b"h1",
                json.dumps(dict(self.options)).encode(),
                "web",
                3,
                7,
                dt.datetime(2024, 3, 13, tzinfo=dt.UTC),
            )
            return iter([record][start["offset"] : end["offset"]])

    class FakeElasticsearchSink(DataSource, DataSourceWriter):
        """Write documents and their index name to the directory given by the `es.nodes` option."""

        @classmethod
        def name(cls):
            return "es"

        def writer(self, schema, overwrite):
            return self

        def write(self, rows):
            documents = [row.asDict() | {"index": self.options["path"]} for row in rows]
            Path(self.options["es.nodes"], f"{uuid.uuid4()}.sent").write_text(
                json.dumps(documents)
            )
            return WriterCommitMessage()

    spark.dataSource.register(FakeKafkaSource)
    spark.dataSource.register(FakeElasticsearchSink)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tillwatch.sources.feeds.KAFKA_FORMAT", FakeKafkaSource.name())
        yield


def read_indexed_documents(folder: Path) -> list[dict]:
    return [
        document
        for path in folder.glob("*.sent")
        for document in json.loads(path.read_text())
    ]


def test_kafka_records_are_mapped_to_message_schema(spark, tmp_path):
    # The broker addresses are placeholders; no connection is made.
    subscription = Subscription(
        "kafka://one:9092,two:9092",
        "web, app",
        "reports",
        "latest",
        {"maxOffsetsPerTrigger": "5"},
    )
    run(
        spark,
        LiveSettings(subscription, str(tmp_path), drain=True),
        LIVE_JOBS["order_archive"],
    )
    [message] = read_feed(spark, str(tmp_path), "order").collect()
    assert (
        message.topic,
        message.partition_id,
        message.msg_offset,
        message.msg_key,
    ) == ("web", 3, 7, "h1")
    expected_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "web,app",
        "groupidprefix": "reports",
        "startingoffsets": "latest",
        "maxoffsetspertrigger": "5",
    }
    assert expected_options.items() <= json.loads(message.msg_value).items()


@pytest.mark.parametrize(
    ("job", "topics"),
    [("dau", "*"), ("signup_activation", "web"), ("order_totals", "web")],
)
def test_kafka_jobs_require_explicit_topics_and_warehouse(spark, tmp_path, job, topics):
    with pytest.raises(ValueError, match="topics|warehouse"):
        LIVE_JOBS[job](
            spark,
            LiveSettings(
                Subscription("kafka://one:9092", topics, "me", "latest"), str(tmp_path)
            ),
        )


def test_kafka_outage_detection_requires_wall_clock(spark, tmp_path, empty_shop):
    settings = LiveSettings(
        Subscription("kafka://one:9092", "web", "me", "latest"),
        str(tmp_path),
        empty_shop,
    )
    with pytest.raises(ValueError, match="wall clock"):
        LIVE_JOBS["feed_outages"](spark, settings)


def test_report_rerun_reuses_document_id(spark, tmp_path):
    source = write_shop(
        tmp_path / "shop", registrations=[("u1", "INFO", "pc", "20240313")]
    )
    for _ in range(2):
        publish_registrations(
            spark,
            dt.date(2024, 3, 14),
            source,
            str(tmp_path / "out"),
            SearchIndex(str(tmp_path)),
        )
    first, second = read_indexed_documents(tmp_path)
    assert first == second
    assert (first["index"], first["day"], first["regCnt"]) == ("{day}-reg", 20240313, 1)


def test_updated_or_replayed_window_reuses_document_id(spark, tmp_path):
    job = LiveJobHarness(
        spark, tmp_path, "registrations", index=SearchIndex(str(tmp_path))
    )
    job.deliver("registration", make_message("13 10:00:01", signup_line("a")))
    delete_last_commit(job.settings, "registrations")
    job.deliver(
        "registration",
        make_message("13 10:00:02", signup_line("b")),
        make_message("13 10:00:10", signup_line("c")),
    )
    job.deliver("registration")
    documents = read_indexed_documents(tmp_path)
    assert len(documents) == 4
    assert len({document["document_id"] for document in documents}) == 2
