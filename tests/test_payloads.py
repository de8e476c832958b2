"""Test feed line and payload parsing. The malformed input in this module is synthetic."""

import pytest

from pagepulse.operators.events import (
    with_change_time_as_event_time,
    parse_events,
    route_events,
)
from pagepulse.operators.feed import extract_payloads
from pagepulse.operators.quality import validate_messages
from pagepulse.tables import FEED_LINES, MESSAGES, RAW_EVENTS
from tests.support import (
    BASE_TIME,
    time_at,
    make_df,
    make_message,
    collect_sorted_rows,
    collect_column_values,
)


def make_raw_events_df(spark, *payloads):
    return make_df(spark, RAW_EVENTS, ({"raw_json": payload} for payload in payloads))


def feed(spark, *lines):
    rows = (
        {"line_no": n, "received_at": BASE_TIME, "value": line}
        for n, line in enumerate(lines)
    )
    return make_df(spark, FEED_LINES, rows)


@pytest.mark.parametrize(
    ("payload", "fields"),
    [
        ('{"title": "Oak", "length": {"old": 1}}', {"title": "Oak", "old_length": 1}),
        ('{"title": "Oak", "bot": "false"}', {"title": "Oak"}),
        ('{"length": {"old": "n/a", "new": 5}}', {"new_length": 5}),
        ('{"length": {"old": 3000000000, "new": 5}}', {"new_length": 5}),
        ('{"length": [1, {"old": 3}], "title": "Oak"}', {"title": "Oak"}),
        ('{"revision": {"old": 3000000000}}', {"revision_old": 3_000_000_000}),
        ('{"title": 7, "Title": "Oak", "USER": "Bo"}', {"title": "7"}),
        ('{"title": true, "user": {"a": 1}, "wiki": [1]}', {}),
        (
            '{"title": "true", "user": "{a}", "wiki": "[1]"}',
            {"title": "true", "user": "{a}", "wiki": "[1]"},
        ),
        ('{"comment": "{\\"title\\": \\"Oak\\"}"}', {}),
        ('{"title": "Oak", "length": {"old": 1, "new":', {}),
        ('{"title": "Oak"', {}),
        ("{'title': 'Oak'}", {}),
        ('[{"title": "Oak"}]', {}),
        ("null", {}),
        ("42", {}),
        ("", {}),
        (None, {}),
    ],
)
def test_parses_only_well_typed_fields_of_json_objects(spark, payload, fields):
    event = (
        parse_events(make_raw_events_df(spark, payload))
        .drop(*RAW_EVENTS.columns)
        .first()
    )
    assert {
        name: value for name, value in event.asDict().items() if value is not None
    } == fields


def test_routing_to_typed_tables_requires_exact_type_match(spark):
    event_types = ["edit", "log", "new", "Edit", "edit ", "categorize"]
    events_df = parse_events(
        make_raw_events_df(
            spark, *(f'{{"type": "{name}"}}' for name in event_types), "broken"
        )
    )
    ids_by_table = {
        table.name: collect_column_values(df, "id")
        for table, df in route_events(events_df).items()
    }
    assert ids_by_table == {
        "raw_events": list(range(7)),
        "events_base": list(range(7)),
        "events_edit": [0],
        "events_log": [1],
        "events_new": [2],
    }


def test_change_time_replaces_event_time_only_when_valid(spark):
    timestamps = [
        "2025-03-04T00:00:00Z",
        "2025-03-04T00:00:00.25Z",
        "2025-02-30T00:00:00Z",
        "2025",
    ]
    payloads = (f'{{"meta": {{"dt": "{timestamp}"}}}}' for timestamp in timestamps)
    events_df = with_change_time_as_event_time(
        parse_events(make_raw_events_df(spark, *payloads), ["change_time"])
    )
    expected = [
        time_at(days=1),
        time_at(days=1, milliseconds=250),
        BASE_TIME,
        BASE_TIME,
    ]
    assert collect_sorted_rows(events_df, "id", "event_time") == list(
        enumerate(expected)
    )


def test_payload_extraction_requires_exact_data_prefix(spark):
    lines_df = feed(
        spark, "", ":ok", "id: 1", "data:{}", "DATA: {}", " data: {}", "data:  {} "
    )
    assert collect_sorted_rows(
        extract_payloads(lines_df), "line_no", "payload", "valid"
    ) == [(6, " {} ", True)]


def test_any_json_value_is_a_valid_payload(spark):
    valid = [
        "null",
        "42",
        "[]",
        '[{"a": 1}]',
        '"text"',
        "{}",
        '{"a": 1, "a": 2}',
        '{"a": 1} tail',
    ]
    invalid = [
        "",
        " ",
        "{bad",
        "{'a': 1}",
        "plain text",
        '{"z": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
    ]
    invalid += [
        '{"a": [1}',
        '{"a": {"b": "\\x"}}',
        '{"a": "\t"}',
        '{"a": "cut',
        '{"a": 1',
        "[1,",
    ]
    payloads_df = extract_payloads(
        feed(spark, *(f"data: {text}" for text in valid + invalid))
    )
    assert collect_column_values(payloads_df.filter("valid"), "payload") == sorted(
        valid
    )


def test_validation_reports_first_failed_check(spark):
    base_payload = {
        "type": "edit",
        "title": 7,
        "user": "Bo",
        "wiki": "big",
        "bot": False,
    }
    cases = [
        (None, "empty"),
        ("", "empty"),
        (" ", "invalid_json"),
        ("[1]", "not_object"),
        (" {}", "missing_field"),
        (base_payload | {"bot": "false"}, "missing_field"),
        (base_payload | {"length": {"new": 1}}, "missing_length"),
        (base_payload | {"type": "new", "length": {"old": 1}}, "missing_length"),
        (base_payload | {"type": "new", "length": {"new": 1}}, "ok"),
        (base_payload | {"type": "unheard of", "extra": 1}, "ok"),
    ]
    messages_df = make_df(
        spark, MESSAGES, (make_message(n, case[0]) for n, case in enumerate(cases))
    )
    expected = [(n, status) for n, (_, status) in enumerate(cases)]
    assert (
        collect_sorted_rows(validate_messages(messages_df), "id", "status") == expected
    )
