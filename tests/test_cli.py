"""End-to-end tests of each CLI subcommand, from argument parsing to the output table."""

import pytest

from pagepulse.cli import main
from pagepulse.cli.commands import COMMANDS
from pagepulse.cli.tables import STORED_TABLES
from pagepulse.jobs.analytics import SUSPICIOUS_EDITS
from pagepulse.jobs.end_to_end import MAIN_TABLES
from pagepulse.plans.catalog import QUERIES
from pagepulse.tables import EVENTS_BASE
from tests.support import assert_same_rows, time_at, run_sql

_STREAM = "--store {store} --progress {scratch}/progress"

# Maps each subcommand that writes to a store to its arguments and one table it populates.
WRITE_COMMANDS = {
    "capture": ("--feed {data} --log {store} " + _STREAM, "change_messages"),
    "ingest": ("--log {data} --since 2025-03-20 " + _STREAM, "events_edit"),
    "run-all": ("--feed {data} --log {store} " + _STREAM, "dashboard_edit_wars"),
    "validate": ("--log {data} --store {store}", "quarantined_messages"),
    "backfill": ("--source {data} --store {store}", "events_log"),
    "republish": ("--source {data} --log {store}", "change_messages"),
    "upsert-events": ("--log {data} --store {store}", "events_base"),
    "widen-edits": ("--source {data} --log {data} " + _STREAM, "events_edit"),
    "analyze": ("--source {data} --store {store} --without-ids", "analytics_reverts"),
    "upsert-activity": (
        "--source {data} --store {store} --run 1",
        "analytics_user_activity",
    ),
    "refresh-trending": (
        "--source {data} --log {data} --store {store}",
        "analytics_trending",
    ),
    "weekly-anomalies": (
        "--source {data} --store {store}",
        "analytics_anomaly_history",
    ),
    "sketch-users": ("--source {data} --store {store}", "daily_user_sketches"),
    "dashboard": ("--store {store}", "dashboard_overview"),
    "live-wiki-counts": ("--log {data} " + _STREAM, "live_wiki_counts"),
    "live-minute-counts": ("--log {data} " + _STREAM, "live_minute_counts"),
    "live-trending": ("--log {data} --trending-window 420 " + _STREAM, "live_trending"),
    "live-edit-wars": ("--log {data} " + _STREAM, "live_edit_wars"),
    "live-alerts": (
        "--log {data} --lateness 60 --batch-bytes 9 " + _STREAM,
        "window_alerts",
    ),
    "live-edit-alerts": ("--log {data} --source {data} " + _STREAM, "edit_alerts"),
    "live-changes": (
        "--log {data} --read-option maxFilesPerTrigger=1 " + _STREAM,
        "distinct_changes",
    ),
    "live-reverts": ("--source {data} " + _STREAM, "live_reverts"),
    "live-page-state": ("--source {data} " + _STREAM, "page_state"),
    "live-quick-deletions": ("--source {data} " + _STREAM, "quick_deletions"),
}


@pytest.fixture
def run(spark, odd_dir, store, tmp_path):
    paths = {"data": odd_dir, "store": store.root, "scratch": tmp_path}
    return lambda line: main([arg.format(**paths) for arg in line.split()], spark)


@pytest.mark.parametrize("command", COMMANDS)
def test_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert (
        exc_info.value.code == 0 and f"pagepulse {command}" in capsys.readouterr().out
    )


@pytest.mark.parametrize("command", WRITE_COMMANDS)
def test_command_populates_output_table(run, store, command):
    arguments, table = WRITE_COMMANDS[command]
    run(f"{command} {arguments}")
    assert not store.read(STORED_TABLES[table]).isEmpty()


def test_analyze_applies_period_and_threshold_options(run, store, odd_dir):
    run(
        "analyze --source {data} --store {store} --since 2025-03-10 --suspicious-bytes 100"
    )
    expected_sql = """
    SELECT wiki, event_time, title, "user", abs(new_length::BIGINT - old_length) AS size_diff,
        0 AS "partition", id
    FROM events_edit WHERE size_diff > 100 AND event_time >= '2025-03-10 00:00:00+00'
    """
    assert_same_rows(store.read(SUSPICIOUS_EDITS), run_sql(odd_dir, expected_sql))


def test_query_returns_same_rows_from_export_and_store(run, spark, tmp_path):
    run("load --source {data} --store {store}")
    run("query edit_wars --source {data} --output {scratch}/exported")
    run("query edit_wars --source {store} --output {scratch}/stored")
    assert_same_rows(
        *(spark.read.parquet(f"{tmp_path}/{name}") for name in ("exported", "stored"))
    )


def test_superseded_lists_generations_replaced_by_reload(run, store, capsys):
    for _ in range(2):
        run("load --source {data} --store {store} --day 2025-03-09")
    run("compact events_base --store {store}")
    run("superseded --store {store}")
    assert store.days(EVENTS_BASE) == [time_at(days=6).date()]
    assert capsys.readouterr().out.count("day=2025-03-09/generation=") == 4


def test_all_time_totals_include_expired_events(run, store, capsys):
    run("load --source {data} --store {store}")
    run("expire --store {store} --keep-days 1")
    run("compact --store {store}")
    run("all-time --store {store} --limit 1")
    assert store.superseded() and "expired_rows" in capsys.readouterr().out


def test_score_users_and_show_print_results(run, capsys):
    run("train-users --source {data} --model {scratch}/model")
    run("score-users --log {data} --model {scratch}/model")
    run("show events_log --source {data} --limit 1")
    stdout = capsys.readouterr().out
    assert "centre" in stdout and "log_action" in stdout


def test_tap_writes_json_files(run, spark, tmp_path):
    run(
        "tap --log {data} --progress {scratch}/progress --output {scratch}/tap --format json"
    )
    assert "raw_json" in spark.read.json(str(tmp_path / "tap")).columns


def test_compact_requires_file_store(run):
    with pytest.raises(SystemExit, match="needs a folder"):
        run("compact events_base --store cassandra://db/wiki")


def test_queries_lists_every_query_with_description(run, capsys):
    run("queries")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


def test_cql_prints_ddl_for_every_main_table(run, capsys):
    run("cql --store cassandra://db/wiki")
    assert capsys.readouterr().out.count("CREATE TABLE") == len(MAIN_TABLES)


def test_analyze_rejects_source_without_events_table(run, store):
    run("dashboard --store {scratch}/elsewhere")
    with pytest.raises(SystemExit, match="holds no events_base"):
        run("analyze --source {scratch}/elsewhere --store {store}")
    assert not store.exists(SUSPICIOUS_EDITS)
