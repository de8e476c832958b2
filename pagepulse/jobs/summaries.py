"""Persisted sketches of active users, for distinct counts without scanning the events."""

from pagepulse.functions.clock import DAY
from pagepulse.operators.sketches import daily_user_sketches
from pagepulse.settings import ALL_TIME, Period
from pagepulse.sources.store import Store, TableSource
from pagepulse.tables import EVENTS_BASE, Table, keep_last_write

USER_SKETCHES = Table(
    "daily_user_sketches",
    "wiki string, day date, events bigint, sketch binary",
    key=("wiki", "day"),
    combine=keep_last_write,
)


def store_user_sketches(
    source: TableSource, store: Store, period: Period = ALL_TIME
) -> None:
    """Upsert a user sketch per wiki for each day overlapping ``period``. Other days are unchanged."""
    events = source.read(EVENTS_BASE, period.widened_to(DAY))
    store.upsert(USER_SKETCHES, daily_user_sketches(events))
