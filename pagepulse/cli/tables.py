"""Registry of tables that can be referenced by name on the command line."""

from pagepulse.jobs import (
    edit_upgrade,
    end_to_end,
    event_store,
    incremental,
    retention,
    summaries,
    validation,
)
from pagepulse.streaming import alerts, changes, counters, detectors, pages, reverts
from pagepulse.tables import MESSAGES

STORED_TABLES = {
    table.name: table
    for table in (
        MESSAGES,
        *end_to_end.MAIN_TABLES,
        validation.ACCEPTED_MESSAGES,
        validation.QUARANTINED_MESSAGES,
        incremental.ANOMALY_HISTORY,
        summaries.USER_SKETCHES,
        *retention.SUMMARIES.values(),
        *counters.TABLES,
        *detectors.TABLES,
        *alerts.TABLES,
        *changes.TABLES,
        *reverts.TABLES,
        *pages.TABLES,
    )
}

# Some jobs write extra columns, which must be preserved when the table is rewritten.
FULL_SCHEMA_TABLES = STORED_TABLES | {
    table.name: table
    for table in (
        edit_upgrade.WIDE_EDITS,
        event_store.MERGED_BASE,
        incremental.ACTIVITY_BY_RUN,
        incremental.REFRESHED_TRENDING,
    )
}
