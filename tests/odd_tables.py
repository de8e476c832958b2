"""Small edge-case tables: nulls, hot keys, ties, boundary values, duplicates and malformed JSON.

All names and payloads are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from pagepulse.tables import (
    EVENTS_BASE,
    EVENTS_EDIT,
    EVENTS_LOG,
    EVENTS_NEW,
    FEED_LINES,
    MESSAGES,
    RAW_EVENTS,
    Table,
)
from tests.support import time_at, make_message

_USERS = [
    "Ada",
    "ada",
    "Ada ",
    "Bo",
    "Cy",
    "Dee",
    "Élan",
    "￮",
    "😀",
    "",
    "2001:DB8::1",
    None,
]
_COLD_TITLES = [
    "hot",
    "Oak",
    'Say "\\"',
    "7",
    "",
    "User:Ada",
    "User:Bo",
    "true",
    None,
    None,
]
_TITLES = ["Hot"] * 8 + _COLD_TITLES
_WIKIS = ["big"] * 8 + ["small", "Big", None]
_TYPES = (
    ["edit"] * 8 + ["log"] * 3 + ["new"] * 2 + ["categorize", "Edit", "edit ", None]
)
_LENGTHS = [0, 100, 100, 149, 150, 150, 5100, 5101, None]
_ACTIONS = [
    ("delete",) * 2,
    ("block",) * 2,
    ("protect",) * 2,
    ("delete", "restore"),
    (None, None),
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "42",
    '"text"',
    '[{"type": "edit"}]',
    "gateway timed out",
    "{'type': 'edit'}",
    '{"type": "edit", "title": "Hot", "length": {"old": 1, "new":',
    "{}",
    '{"Type": "edit", "title": 7, "user": true, "wiki": ["big"], "bot": "false"}',
    '{"type": "edit", "title": {"a": 1}, "meta": "none", "length": {"old": "n/a", "new": 5}}',
    '{"type": "new", "id": 1.5, "length": {"new": 3000000000}, "revision": [1, 2]}',
    '{"type": "edit", "length": {"old": -2147483648, "new": 2147483647}}',
]


def generate_edge_case_tables(
    seed: int = 7, size: int = 900
) -> dict[Table, list[dict]]:
    """Generate the feed, message and event tables from a single sequence of changes."""
    rng = random.Random(seed)
    changes = [_random_change(rng, index) for index in range(size)]
    for edit_index, change in enumerate(changes[:: size // 30]):
        change.update(_make_edit_war_change(edit_index))

    def sample_events(event_type: str | None = None) -> list[dict]:
        rows = [
            row
            for row in changes
            if event_type in (None, row["type"]) and rng.random() < 0.95
        ]
        return [
            row | {"user": None, "type": None} if rng.random() < 0.03 else row
            for row in rows
        ]

    raw_events = [
        row | {"raw_json": _make_payload(rng, row)} for row in changes[size // 2 :]
    ]
    return {
        EVENTS_BASE: sample_events(),
        EVENTS_EDIT: sample_events("edit"),
        EVENTS_LOG: sample_events("log"),
        EVENTS_NEW: sample_events("new"),
        RAW_EVENTS: raw_events,
        MESSAGES: _make_messages(rng, changes),
        FEED_LINES: _make_feed_lines(rng, changes),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    """Pick from a few timestamps over four weeks, at or near window, session and day boundaries."""
    return time_at(
        days=rng.choice([0, 5, 6, 6, 6, 7, 7, 13, 14, 21, 22, 23]),
        minutes=rng.choice([0, 0, 0, 4, 5, 5, 10, 40, 60]),
        milliseconds=rng.choice([0, 0, 0, 1, -1]),
    )


def _random_change(rng: random.Random, index: int) -> dict:
    revision = rng.randrange(60)
    parent_revisions = [revision - 1] * 6 + [revision - 3, revision, revision + 1, None]
    log_type, log_action = rng.choice(_ACTIONS)
    new_length = (
        rng.choice([40_000, 90_000]) if rng.random() < 0.02 else rng.choice(_LENGTHS)
    )
    return {
        "id": 5_000_000_000 + index,
        "event_time": _random_timestamp(rng),
        "type": rng.choice(_TYPES),
        "title": rng.choice(_TITLES),
        "user": rng.choice(_USERS),
        "wiki": rng.choice(_WIKIS),
        "bot": rng.choice([False, False, False, True, None]),
        "old_length": rng.choice(_LENGTHS),
        "new_length": new_length,
        "length": new_length,
        "revision_old": rng.choice(parent_revisions),
        "revision_new": rng.choice([revision] * 12 + [None]),
        "log_type": log_type,
        "log_action": log_action,
    }


def _make_edit_war_change(edit_index: int) -> dict:
    """Build one edit of an edit war in which two users revert each other every three hours."""
    return {
        "event_time": time_at(days=5, hours=3 * edit_index),
        "type": "edit",
        "title": "Oak",
        "user": ["Ada", "Bo"][edit_index % 2],
        "wiki": "big",
        "old_length": [100, 150][edit_index % 2],
        "new_length": [150, 100][edit_index % 2],
        "revision_old": 100 + edit_index,
        "revision_new": 101 + edit_index,
    }


def _make_payload(rng: random.Random, change: dict) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(_MALFORMED_PAYLOADS)
    change_time = change["event_time"] - timedelta(
        milliseconds=rng.choice([-5, 0, 900, 600_000, 600_001])
    )
    iso_time = change_time.isoformat(timespec="milliseconds").replace("+00:00", "Z")
    payload = {
        name: change[name]
        for name in ("type", "title", "user", "wiki", "bot", "log_type")
    }
    payload |= {
        "meta": {
            "dt": rng.choice(
                [iso_time] * 6 + [None, "unknown", "2025-02-30T00:00:00Z", "2025-03-03"]
            ),
            "id": rng.choice(
                [f"change-{change['id']}", f"change-{rng.randrange(9)}", "", None]
            ),
        },
        "log_action": change["log_action"],
        "length": {"old": change["old_length"], "new": change["new_length"]},
        "revision": {"old": change["revision_old"], "new": change["revision_new"]},
        "namespace": rng.choice([0, 4, "4", None]),
        "minor": rng.choice([True, False, 1]),
    }
    return json.dumps(payload, ensure_ascii=rng.random() < 0.5)


def _make_messages(rng: random.Random, changes: list[dict]) -> list[dict]:
    rows = []
    for index, change in enumerate(changes):
        partition = rng.choice([0, 0, 1, 2])
        offset = change["id"] if partition == 0 or index % 50 == 0 else index
        timestamp = (
            _random_timestamp(rng) if rng.random() < 0.1 else change["event_time"]
        )
        rows.append(
            make_message(offset, _make_payload(rng, change), timestamp, partition)
        )
    rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _make_feed_lines(rng: random.Random, changes: list[dict]) -> list[dict]:
    lines = []
    for change in changes:
        prefix = rng.choice(["data: "] * 12 + ["data:", "DATA: ", " data: "])
        lines.append(
            (change["event_time"], prefix + (_make_payload(rng, change) or ""))
        )
        lines.append(
            (
                _random_timestamp(rng),
                rng.choice(["", ":ok", ": ping", rng.choice(lines)[1]]),
            )
        )
    return [
        {"line_no": line_no, "received_at": received_at, "value": value}
        for line_no, (received_at, value) in enumerate(lines, start=1)
    ]
