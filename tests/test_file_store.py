"""Tests for FileStore: overwrites, appends, upserts, partition pruning and write atomicity."""

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error, when

from pagepulse import Period
from pagepulse.operators.upsert import upsert
from pagepulse.plans import live
from pagepulse.sources.export import ParquetExport
from pagepulse.sources.file_store import FileStore
from pagepulse.sources.filesystem import FileSystem
from pagepulse.streaming.runner import StreamConfig
from pagepulse.tables import EVENTS_BASE, EVENTS_EDIT, Table, keep_last_write
from tests.support import (
    assert_same_rows,
    time_at,
    make_events_df,
    collect_sorted_rows,
    make_df_from_tuples,
    collect_column_values,
    write_export,
)

COUNTS_TABLE = Table(
    "counts", "wiki string, total bigint", key=("wiki",), combine=keep_last_write
)


def make_counts_df(spark, **totals):
    return make_df_from_tuples(spark, COUNTS_TABLE.schema, totals.items())


def make_events_on_days(spark, *days, first_id=0):
    rows = (
        {"id": first_id + n, "event_time": time_at(days=day)}
        for n, day in enumerate(days)
    )
    return make_events_df(spark, rows)


def get_file_mtimes(store):
    return {
        path: path.stat().st_mtime_ns for path in Path(store.root).rglob("*.parquet")
    }


def get_consumed_ids(store, stream_config):
    """Run the stream until it catches up and return all ids written to its sink so far."""
    sink_path = f"{stream_config.location}-copy"
    stream = store.stream(EVENTS_BASE, stream_config.location)
    stream_config.start(stream.writeStream.option("path", sink_path)).awaitTermination()
    return collect_column_values(
        store.spark.read.schema(EVENTS_BASE.schema).parquet(sink_path), "id"
    )


def copy_without_superseded_files(store):
    """Copy the store without its superseded files, simulating retention cleanup."""
    superseded_paths = set(store.superseded())

    def ignore_superseded(folder, names):
        return [name for name in names if f"{folder}/{name}" in superseded_paths]

    copy_root = shutil.copytree(
        store.root, f"{store.root}-kept", ignore=ignore_superseded
    )
    return FileStore(store.spark, copy_root)


def test_missing_table_reads_as_empty_with_declared_schema(store):
    assert store.read(COUNTS_TABLE).dtypes == [("wiki", "string"), ("total", "bigint")]
    assert store.read(COUNTS_TABLE).isEmpty() and not store.exists(COUNTS_TABLE)


def test_append_adds_rows_and_replace_overwrites_them(spark, store):
    store.append(EVENTS_BASE, make_events_on_days(spark, 0, 1))
    appended_df = store.append(
        EVENTS_BASE, make_events_on_days(spark, 1, 2, first_id=2)
    )
    assert collect_column_values(appended_df, "id") == [2, 3]
    assert collect_column_values(store.read(EVENTS_BASE), "id") == [0, 1, 2, 3]
    store.replace(EVENTS_BASE, make_events_on_days(spark, 1, first_id=9))
    assert collect_column_values(store.read(EVENTS_BASE), "id") == [9]


def test_replace_with_empty_dataframe_truncates_table(spark, store):
    store.replace(COUNTS_TABLE, make_counts_df(spark, big=1))
    store.replace(COUNTS_TABLE, make_counts_df(spark))
    assert store.read(COUNTS_TABLE).isEmpty()


def test_replacing_table_from_itself_preserves_read_snapshot(spark, store):
    store.replace(COUNTS_TABLE, make_counts_df(spark, big=1))
    snapshot_df = store.read(COUNTS_TABLE)
    store.replace(COUNTS_TABLE, snapshot_df.withColumn("total", col("total") + 1))
    assert (
        collect_sorted_rows(snapshot_df),
        collect_sorted_rows(store.read(COUNTS_TABLE)),
    ) == ([("big", 1)], [("big", 2)])


def test_upsert_is_last_write_wins_including_nulls(spark, store):
    store.upsert(
        COUNTS_TABLE,
        make_df_from_tuples(
            spark, COUNTS_TABLE.schema, [("a", 1), ("b", 2), (None, 3)]
        ),
    )
    store.upsert(
        COUNTS_TABLE,
        make_df_from_tuples(
            spark, COUNTS_TABLE.schema, [("a", None), ("c", 1), (None, 0)]
        ),
    )
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == [
        ("a", None),
        ("b", 2),
        ("c", 1),
        (None, 0),
    ]


def test_dataframe_upsert_reports_merge_action_per_row(spark):
    merged = upsert(
        make_counts_df(spark, a=1, b=2), make_counts_df(spark, a=1, c=3), ["wiki"]
    )
    assert collect_sorted_rows(merged) == [
        ("a", 1, "replaced"),
        ("b", 2, "kept"),
        ("c", 3, "inserted"),
    ]


def test_compaction_merges_upserts_and_is_idempotent(spark, store):
    for i in range(3):
        store.upsert(
            COUNTS_TABLE, make_counts_df(spark, shared=i, **{f"w{i}": 9}).coalesce(1)
        )
    assert len(store.read(COUNTS_TABLE).inputFiles()) == 3
    store.compact(COUNTS_TABLE)
    mtimes_before = get_file_mtimes(store)
    store.compact(COUNTS_TABLE)
    assert (
        get_file_mtimes(store) == mtimes_before
        and len(store.read(COUNTS_TABLE).inputFiles()) == 1
    )
    store.upsert(COUNTS_TABLE, make_counts_df(spark, w0=7))
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == [
        ("shared", 2),
        ("w0", 7),
        ("w1", 9),
        ("w2", 9),
    ]


def test_file_listing_skips_superseded_writes(spark, store, monkeypatch):
    for i in range(4):
        store.append(EVENTS_BASE, make_events_on_days(spark, 0, first_id=i))
    store.compact(EVENTS_BASE)
    listed_paths = []
    original_matching = FileSystem.matching

    def spy_matching(fs, pattern):
        listed_paths.extend(matches := original_matching(fs, pattern))
        return matches

    monkeypatch.setattr(FileSystem, "matching", spy_matching)
    store.insert_missing(EVENTS_BASE, make_events_on_days(spark, 0, 0, first_id=3))
    assert collect_column_values(store.read(EVENTS_BASE), "id") == [0, 1, 2, 3, 4]
    assert len({path for path in listed_paths if "write=" in path}) == 2


def test_files_are_sorted_by_the_sort_column(spark, store):
    df = make_events_df(
        spark,
        ({"id": n * 37 % 101, "event_time": time_at(days=n % 2)} for n in range(101)),
    )
    store.append(replace(EVENTS_BASE, sort_column="id"), df)
    ids_per_file = [
        pq.ParquetFile(path).read()["id"].to_pylist() for path in get_file_mtimes(store)
    ]
    assert len(ids_per_file) == 2 and all(ids == sorted(ids) for ids in ids_per_file)


def test_read_rejects_write_directory_outside_any_generation(store):
    Path(store.root, COUNTS_TABLE.name, "write=0000000000").mkdir(parents=True)
    with pytest.raises(ValueError, match="lies in no generation"):
        store.read(COUNTS_TABLE)


def test_replayed_batch_writes_only_missing_day_partitions(spark, store):
    store.append_batch(EVENTS_BASE, make_events_on_days(spark, 0), 3)
    mtimes_before = get_file_mtimes(store)
    store.complete_batch(EVENTS_BASE, make_events_on_days(spark, 0, 1), 3)
    assert collect_column_values(store.read(EVENTS_BASE), "id") == [0, 1]
    assert mtimes_before.items() < get_file_mtimes(store).items()


def test_compaction_preserves_deletes_and_earlier_snapshots(spark, store):
    table = replace(COUNTS_TABLE, standing="total IS NOT NULL")
    for batch_id, totals in [(0, {"a": 1}), (4, {"a": None}), (5, {"b": 2})]:
        store.append_batch(table, make_counts_df(spark, **totals), batch_id)
    store.compact(table)
    store.complete_batch(table, make_counts_df(spark, b=2), 5)
    store.append_batch(table, make_counts_df(spark, c=3), 6)
    assert collect_sorted_rows(store.read(table)) == [("b", 2), ("c", 3)]
    assert collect_sorted_rows(store.read_days(table, None, before=4)) == [("a", 1)]
    with pytest.raises(FileNotFoundError, match="before write 4"):
        copy_without_superseded_files(store).read_days(table, None, before=4)


@pytest.mark.parametrize("rewrite", ["replace", "replace_days", "compact"])
def test_new_stream_matches_batch_read(spark, store, tmp_path, rewrite):
    store.append(EVENTS_BASE, make_events_on_days(spark, 0, 1))
    store.append(EVENTS_BASE, make_events_on_days(spark, 1, 2, first_id=2))
    replacement_df = make_events_on_days(spark, 1, 1, 3, first_id=10)
    days = [time_at(days=n).date() for n in (1, 3)]
    arguments = {
        "replace": [replacement_df],
        "replace_days": [replacement_df, days],
        "compact": [],
    }
    getattr(store, rewrite)(EVENTS_BASE, *arguments[rewrite])
    store.append(EVENTS_BASE, make_events_on_days(spark, 0, 1, first_id=20))
    expected = collect_column_values(store.read(EVENTS_BASE), "id")
    for name, source in {
        "whole": store,
        "pruned": copy_without_superseded_files(store),
    }.items():
        assert get_consumed_ids(source, StreamConfig(str(tmp_path / name))) == expected


def test_stream_reads_each_row_exactly_once_across_compactions(spark, store, progress):
    for i in range(5):
        store.append(
            EVENTS_BASE, make_events_on_days(spark, 0, 1 + i // 3, first_id=2 * i)
        )
        store.compact(EVENTS_BASE)
        if i in (1, 4):
            assert get_consumed_ids(store, progress) == list(range(2 * i + 2))


def test_stream_fails_when_source_table_is_replaced(spark, store, progress):
    store.append(EVENTS_BASE, make_events_on_days(spark, 0))
    assert get_consumed_ids(store, progress) == [0]
    store.replace(EVENTS_BASE, make_events_on_days(spark, 0, 0))
    with pytest.raises(
        StreamingQueryException, match="replaced after this stream began"
    ):
        get_consumed_ids(store, progress)
    with pytest.raises(ValueError, match="needs a progress folder"):
        store.stream(EVENTS_BASE)


def test_page_state_counts_all_edits_after_store_reload(spark, store, data_root):
    sample_dir = str(data_root / "sf0.001")
    edits = ParquetExport(spark, sample_dir).read(EVENTS_EDIT)
    store.replace(EVENTS_EDIT, edits.filter("id % 2 = 0"))
    store.replace(EVENTS_EDIT, edits)
    assert_same_rows(
        *(live.page_state_merge(spark, source) for source in (store.root, sample_dir))
    )


@pytest.mark.parametrize("write", ["replace", "upsert", "append"])
def test_failed_write_leaves_table_unchanged(spark, store, write):
    store.replace(COUNTS_TABLE, make_counts_df(spark, big=1))
    total = when(col("id") < 7, col("id")).otherwise(raise_error("disk full"))
    failing_df = spark.range(8, numPartitions=8).withColumns(
        {"wiki": col("id"), "total": total}
    )
    with pytest.raises(Exception, match="disk full"):
        getattr(store, write)(COUNTS_TABLE, failing_df)
    assert collect_sorted_rows(store.read(COUNTS_TABLE)) == [("big", 1)]


def test_replace_rejects_missing_required_column(spark, store):
    with pytest.raises(ValueError, match="events_base lacks required columns: user"):
        store.replace(EVENTS_BASE, make_events_on_days(spark, 0).drop("user"))


def test_insert_missing_deduplicates_by_partition_and_offset(spark, store):
    store.insert_missing(EVENTS_BASE, make_events_df(spark, [{"id": 5}]))
    same_offset_df = make_events_df(
        spark, ({"id": 5, "partition": n} for n in range(200))
    )
    for _ in range(2):
        store.insert_missing(EVENTS_BASE, same_offset_df)
    assert collect_column_values(store.read(EVENTS_BASE), "partition") == list(
        range(200)
    )


def test_insert_missing_skips_write_when_all_rows_exist(spark, store, monkeypatch):
    store.append(EVENTS_BASE, make_events_on_days(spark, 0, 0, 1))
    writes = []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda _, path: writes.append(path))
    store.insert_missing(EVENTS_BASE, make_events_on_days(spark, 0, 0, 1))
    assert not writes


def test_insert_missing_adds_new_row_despite_existing_duplicates(spark, store):
    store.append(EVENTS_BASE, make_events_df(spark, [{"id": 1}] * 2))
    store.insert_missing(EVENTS_BASE, make_events_df(spark, []))
    store.insert_missing(EVENTS_BASE, make_events_df(spark, [{"id": 1}, {"id": 2}]))
    assert collect_sorted_rows(store.read(EVENTS_BASE), "id", "title") == [
        (1, None),
        (1, None),
        (2, None),
    ]


def test_single_day_read_prunes_other_partitions(spark, store):
    store.replace(EVENTS_BASE, make_events_on_days(spark, 0, 1, 1.5, 2))
    day_df = store.read(EVENTS_BASE, Period.of_days(time_at(days=1).date()))
    assert collect_column_values(day_df, "id") == [1, 2]
    assert all("day=2025-03-04" in path for path in day_df.inputFiles())


def test_replace_days_leaves_other_partitions_unchanged(spark, store):
    store.replace(EVENTS_BASE, make_events_on_days(spark, 0, 1, 2))
    mtimes_before = get_file_mtimes(store)
    store.replace_days(
        EVENTS_BASE,
        make_events_on_days(spark, 1, 2, first_id=7),
        [time_at(days=1).date()],
    )
    assert collect_column_values(store.read(EVENTS_BASE), "id") == [0, 2, 7]
    assert mtimes_before.items() <= get_file_mtimes(store).items()


def test_compaction_preserves_rows_and_reports_superseded_paths(spark, store):
    store.append(EVENTS_BASE, make_events_on_days(spark, 0, 1))
    store.append(EVENTS_BASE, make_events_on_days(spark, 1, first_id=2))
    store.compact(EVENTS_BASE)
    store.insert_missing(EVENTS_BASE, make_events_on_days(spark, 1, 1, first_id=2))
    df = store.read(EVENTS_BASE)
    assert collect_column_values(df, "id") == [0, 1, 2, 3]
    superseded_paths = store.superseded()
    assert (
        len(superseded_paths) == 1
        and len(list(Path(superseded_paths[0]).glob("write=*"))) == 2
    )
    assert not any(
        folder in path for folder in superseded_paths for path in df.inputFiles()
    )


def test_supports_paths_with_spaces_and_commas(spark, tmp_path, progress):
    export = ParquetExport(
        spark, write_export(tmp_path / "a, b", {EVENTS_BASE: [{"id": 1}]})
    )
    store = FileStore(spark, str(tmp_path / "c, d"))
    store.append(EVENTS_BASE, make_events_on_days(spark, 0))
    combined_stream = export.stream(EVENTS_BASE).unionByName(store.stream(EVENTS_BASE))
    progress.start(
        combined_stream.writeStream.option("path", str(tmp_path / "out"))
    ).awaitTermination()
    assert collect_column_values(spark.read.parquet(str(tmp_path / "out")), "id") == [
        0,
        1,
    ]
