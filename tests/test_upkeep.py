"""Test retention, edit schema migration and analytics on edits without IDs, including failures."""

import pytest

from pagepulse.jobs import analytics, edit_upgrade, retention
from pagepulse.sources.file_store import FileStore
from pagepulse.tables import EVENTS_BASE, EVENTS_EDIT, MESSAGES, RAW_EVENTS
from tests.support import (
    IncrementalExport,
    time_at,
    make_edits_df,
    make_events_df,
    make_df,
    make_message,
    collect_sorted_rows,
    make_sized_edit,
    collect_column_values,
)


class FailingReplaceStore(FileStore):
    def replace_days(self, table, df, days):
        raise OSError("outage")


def test_retention_preserves_totals_across_failures_retries_and_late_data(spark, store):
    def append_events(*days):
        store.append(
            EVENTS_BASE,
            make_events_df(spark, ({"event_time": time_at(days=day)} for day in days)),
        )

    def get_retention_counts():
        metrics_df = retention.compute_all_time_metrics(store).filter(
            "result = 'wiki_counts'"
        )
        return collect_sorted_rows(metrics_df, "expired_rows", "kept_rows")

    append_events(0, 0, 7.99, 8, 10.5)
    with pytest.raises(OSError, match="outage"):
        retention.expire_events(FailingReplaceStore(spark, store.root), keep_days=2)
    assert get_retention_counts() == [(0, 5)]
    append_events(0)
    store.compact(EVENTS_BASE)
    for _ in range(2):
        retention.expire_events(store, keep_days=2)
        assert get_retention_counts() == [(4, 2)]
    append_events(0)
    retention.expire_events(store, keep_days=0)
    assert get_retention_counts() == [(6, 1)]
    assert collect_column_values(store.read(EVENTS_BASE), "event_time") == [
        time_at(days=10.5)
    ]


def test_schema_migration_is_backward_compatible_and_idempotent(
    spark, store, progress, tmp_path
):
    store.append(
        EVENTS_EDIT,
        make_edits_df(
            spark,
            [
                make_sized_edit(5),
                make_sized_edit(6),
                make_sized_edit(7, event_time=time_at(days=1)),
            ],
        ),
    )
    original_rows = collect_sorted_rows(store.read(EVENTS_EDIT))
    raw_payloads = ['{"comment": 12, "minor": true, "length": {"new": 99}}', "{cut"]
    archive_df = make_df(
        spark, RAW_EVENTS, ({"raw_json": raw_json} for raw_json in raw_payloads)
    )
    with pytest.raises(OSError, match="outage"):
        edit_upgrade.widen_edits(archive_df, FailingReplaceStore(spark, store.root))

    source = IncrementalExport(spark, tmp_path / "input")
    payload = {"type": "edit", "comment": "new"}
    for _ in range(2):
        assert collect_sorted_rows(store.read(EVENTS_EDIT))[:3] == original_rows
        edit_upgrade.widen_edits(archive_df, store)
        source.deliver(
            MESSAGES, (make_message(n, payload, time_at(days=5)) for n in (2, 3, 3))
        )
        query = edit_upgrade.start_wide_ingest(source.stream(MESSAGES), store, progress)
        query.awaitTermination()
    assert collect_sorted_rows(
        edit_upgrade.read_wide_edits(store), "new_length", "comment", "origin"
    ) == [
        (5, "12", "archive"),
        (6, None, "archive"),
        (7, None, "unfilled"),
        (None, "new", "stream"),
    ]


def test_upsert_preserves_duplicate_edits_without_ids(spark, store):
    edit_table = analytics.EDITS_WITHOUT_IDS
    reverts_table = analytics.REVERTS
    rows = [
        make_sized_edit(9000, revision_new=None),
        *[make_sized_edit(6000, revision_new=2)] * 3,
    ]
    store.replace(
        edit_table, make_edits_df(spark, [*rows, make_sized_edit(6010, revision_new=1)])
    )
    for _ in range(2):
        analytics.run_analytics(
            store,
            store,
            results=[reverts_table],
            keep_earlier=True,
            edit_table=edit_table,
        )
    assert collect_column_values(store.read(reverts_table), "prev_diff") == [
        6000,
        6000,
        6010,
    ]
