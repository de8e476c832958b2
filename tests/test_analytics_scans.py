"""Tests for input handling and result completeness of analyses that share an edit table scan."""

import pytest

from pagepulse import Thresholds
from pagepulse.jobs import analytics
from pagepulse.operators import ordered
from pagepulse.tables import EVENTS_EDIT
from tests.support import (
    assert_same_rows,
    make_edits_df,
    session_settings,
    make_sized_edit,
    collect_column_values,
)

SHARED_SCAN_OUTPUTS = (
    analytics.SUSPICIOUS_EDITS,
    analytics.ANOMALIES,
    analytics.REVERTS,
)
WITHOUT_IDS = analytics.EDITS_WITHOUT_IDS


@pytest.mark.parametrize(
    "edit_table", [EVENTS_EDIT, WITHOUT_IDS], ids=["ids", "no ids"]
)
@pytest.mark.parametrize(
    ("sizes", "counts"),
    [
        pytest.param([0] * 40 + [900, 900, None], [0, 2, 40], id="anomalous only"),
        pytest.param([6000, 6000, 9000, None], [3, 0, 1], id="oversized only"),
        pytest.param([0] * 40 + [6000, 90_000], [2, 1, 39], id="both"),
        pytest.param([6000], [1, 0, 0], id="no deviation"),
        pytest.param([None, None], [0, 0, 0], id="no sizes"),
        pytest.param([], [0, 0, 0], id="no edits"),
    ],
)
def test_shared_scan_matches_standalone_analyses(
    spark, store, edit_table, sizes, counts
):
    store.replace(edit_table, make_edits_df(spark, map(make_sized_edit, sizes)))
    analytics.run_analytics(
        store, store, results=SHARED_SCAN_OUTPUTS, edit_table=edit_table
    )
    shared_results = [store.read(table).toArrow() for table in SHARED_SCAN_OUTPUTS]
    assert [result.num_rows for result in shared_results] == counts
    for table, result in zip(SHARED_SCAN_OUTPUTS, shared_results, strict=True):
        analytics.run_analytics(store, store, results=[table], edit_table=edit_table)
        assert_same_rows(result, store.read(table))


def test_shared_scan_applies_custom_thresholds_and_preserves_duplicate_ids(
    spark, store
):
    store.replace(
        EVENTS_EDIT,
        make_edits_df(
            spark, (make_sized_edit(size, id=size) for size in [0, 100, 200] * 2)
        ),
    )
    for thresholds, suspicious_ids, anomalous_ids in [
        (
            Thresholds(suspicious_bytes=50, anomaly_z=1),
            [100, 100, 200, 200],
            [200, 200],
        ),
        (
            Thresholds(suspicious_bytes=150, anomaly_z=-1),
            [200, 200],
            [100, 100, 200, 200],
        ),
    ]:
        analytics.run_analytics(store, store, thresholds, results=SHARED_SCAN_OUTPUTS)
        assert (
            collect_column_values(store.read(analytics.SUSPICIOUS_EDITS), "id")
            == suspicious_ids
        )
        assert (
            collect_column_values(store.read(analytics.ANOMALIES), "id")
            == anomalous_ids
        )


def test_slice_count_is_bounded_for_hot_title_with_null_edit_sizes(
    spark, store, monkeypatch
):
    slice_results = []
    original_slice_hot_keys = ordered.slice_hot_keys

    def spy_slice_hot_keys(*args):
        slice_results.append(original_slice_hot_keys(*args))
        return slice_results[-1]

    monkeypatch.setattr(ordered, "slice_hot_keys", spy_slice_hot_keys)
    monkeypatch.setattr(ordered, "_MAX_SLICES", 10)
    rows = (make_sized_edit(None, title="Oak", revision_new=n) for n in range(5000))
    store.replace(WITHOUT_IDS, make_edits_df(spark, rows))
    with session_settings(spark, {ordered.SLICE_ROWS_SETTING: "50"}):
        analytics.run_analytics(
            store, store, results=SHARED_SCAN_OUTPUTS, edit_table=WITHOUT_IDS
        )
    slice_sizes = collect_column_values(
        slice_results[0].rows.groupBy(ordered.SLICE).count(), "count"
    )
    assert (
        sum(slice_sizes) == 5000 and max(slice_sizes) < 1250 and len(slice_sizes) < 20
    )
