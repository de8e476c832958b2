"""Tests for the options and data that the Kafka and Cassandra adapters pass to their connectors.

A fake data source replaces the connectors, so no broker or database is required. The host names
are placeholders.
"""

import json
import pickle
from dataclasses import replace
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from pagepulse.jobs.analytics import WIKI_COUNTS
from pagepulse.sources.cassandra import CassandraStore
from pagepulse.sources.export import ParquetExport
from pagepulse.sources.file_store import FileStore
from pagepulse.sources.locations import open_log, open_source, open_store
from pagepulse.streaming.counters import LIVE_WIKI_COUNTS
from pagepulse.tables import EVENTS_BASE, MESSAGES
from tests.support import (
    assert_same_rows,
    make_events_df,
    make_df,
    make_message,
    make_df_from_tuples,
    collect_column_values,
)


@pytest.fixture
def last_call(spark, tmp_path):
    """Register the fake ``stand_in`` format and return a getter for its last recorded call."""
    call_path = tmp_path / "call.json"

    class FakeWriter(DataSourceWriter):
        def write(self, iterator):
            for row in iterator:
                (tmp_path / f"{uuid4()}.row").write_bytes(pickle.dumps(tuple(row)))
            return WriterCommitMessage()

    class FakeReader(DataSourceReader):
        def read(self, partition):
            return (pickle.loads(path.read_bytes()) for path in tmp_path.glob("*.row"))

    class FakeDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            call_path.write_text(json.dumps(dict(self.options)))
            return self.options["columns"]

        def reader(self, schema):
            return FakeReader()

        def writer(self, schema, overwrite):
            call = {**self.options, "written": schema.names, "overwrite": overwrite}
            call_path.write_text(json.dumps(call))
            return FakeWriter()

    spark.dataSource.register(FakeDataSource)
    return lambda: json.loads(Path(call_path).read_text())


def test_kafka_publishes_values_without_keys(spark, last_call):
    log = replace(
        open_log(spark, "kafka://one:9092,two:9092/changes"), format="stand_in"
    )
    log.publish(make_df(spark, MESSAGES, [make_message(0, {})]))
    assert last_call() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "topic": "changes",
        "written": ["value"],
        "overwrite": False,
    }


def test_kafka_stream_starts_at_latest_offsets_with_message_columns(spark, last_call):
    columns = f"key binary, topic string, {MESSAGES.schema}"
    log = replace(
        open_log(spark, "kafka://one:9092/changes", columns=columns), format="stand_in"
    )
    stream = log.stream()
    assert stream.isStreaming and stream.columns == MESSAGES.columns
    assert (last_call()["subscribe"], last_call()["startingoffsets"]) == (
        "changes",
        "latest",
    )
    assert last_call()["maxoffsetspertrigger"] == "1000000"
    assert (
        log.read().columns == MESSAGES.columns and "startingoffsets" not in last_call()
    )


@pytest.mark.parametrize(
    ("write", "overwrite"),
    [("replace", True), ("upsert", False), ("insert_missing", False)],
)
def test_cassandra_truncates_only_on_replace(spark, last_call, write, overwrite):
    store = replace(open_store(spark, "cassandra://db/changes"), format="stand_in")
    getattr(store, write)(
        WIKI_COUNTS, make_df_from_tuples(spark, WIKI_COUNTS.schema, [("big", 1)])
    )
    call = last_call()
    assert (call["keyspace"], call["table"]) == ("changes", "analytics_wiki_counts")
    assert call["spark.cassandra.connection.host"] == "db"
    assert call["overwrite"] == ("confirm.truncate" in call) == overwrite


def test_cassandra_validates_tables_against_their_definitions(spark, last_call):
    options = {"columns": "wiki string, event_count int"}
    store = CassandraStore(spark, options=options, format="stand_in")
    assert store.read(WIKI_COUNTS).dtypes == [
        ("wiki", "string"),
        ("event_count", "bigint"),
    ]
    with pytest.raises(ValueError, match="lacks required columns"):
        store.read(EVENTS_BASE)
    with pytest.raises(ValueError, match="more than the last write"):
        store.upsert(LIVE_WIKI_COUNTS, LIVE_WIKI_COUNTS.empty(spark))


def test_cassandra_encodes_and_round_trips_null_and_empty_keys(spark, last_call):
    store = CassandraStore(
        spark, options={"columns": WIKI_COUNTS.schema}, format="stand_in"
    )
    counts = make_df_from_tuples(
        spark, WIKI_COUNTS.schema, [("big", 1), ("", 2), (None, 3), ("null", 4)]
    )
    store.replace(WIKI_COUNTS, counts)
    assert all(collect_column_values(store.read(replace(WIKI_COUNTS, key=())), "wiki"))
    assert_same_rows(store.read(WIKI_COUNTS), counts)


def test_cassandra_partition_key_includes_all_key_columns(spark):
    assert CassandraStore(spark, "changes").definition(MESSAGES) == (
        'CREATE TABLE IF NOT EXISTS changes.change_messages ("partition" int, "offset" bigint, '
        '"timestamp" timestamp, "value" blob, PRIMARY KEY (("partition", "offset")));'
    )


def test_open_source_detects_type_from_directory_contents(spark, odd_dir, store):
    with pytest.raises(FileNotFoundError):
        open_source(spark, store.root)
    store.append(EVENTS_BASE, make_events_df(spark, [{}]))
    assert isinstance(open_source(spark, store.root), FileStore)
    assert isinstance(open_source(spark, odd_dir), ParquetExport)


def test_open_log_rejects_kafka_uri_without_topic(spark):
    with pytest.raises(ValueError, match="expected kafka://"):
        open_log(spark, "kafka://one:9092")
