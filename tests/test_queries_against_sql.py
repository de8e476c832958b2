"""Test each catalog query against the DuckDB reference SQL defined in the same module."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from pagepulse.plans import ingestion, results
from pagepulse.plans.catalog import QUERIES
from tests.support import SETTINGS_BY_DATASET, assert_same_rows, run_sql

SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATASET)
def running(request, spark):
    """Run the selected queries concurrently and yield the data directory and futures by name."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    session = spark.newSession()
    for key, value in SETTINGS_BY_DATASET[request.param].items():
        session.conf.set(key, value)
    test_items = (
        item for item in request.session.items if "running" in item.fixturenames
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in test_items)

    def run_query(name):
        return QUERIES[name](session, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(running, name):
    data_dir, futures = running
    assert_same_rows(futures[name].result(), run_sql(data_dir, SQL_STATEMENTS[name]))


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_reference_sql_returns_rows_for_edge_case_tables(odd_dir, name):
    assert run_sql(odd_dir, SQL_STATEMENTS[name]).num_rows


def test_stored_analytics_match_reference_sql(spark, any_dir):
    stored_df = results.analytics_refresh_job(spark, any_dir)
    assert_same_rows(
        stored_df.drop("cluster"), run_sql(any_dir, results.ANALYSIS_RESULTS_SQL)
    )
    assert stored_df.filter("(result = 'user_clusters') = (cluster IS NULL)").isEmpty()


def test_analytics_for_edits_without_ids_match_reference_sql(spark, any_dir):
    stored_df = results.analytics_without_ids_job(spark, any_dir).drop("cluster")
    assert_same_rows(
        stored_df, run_sql(any_dir, results.ANALYSIS_RESULTS_WITHOUT_IDS_SQL)
    )


def test_republished_edits_round_trip(spark, any_dir):
    stored_edits_sql = """
    SELECT id, event_time, 'edit' AS type, title, "user", wiki,
        old_length, new_length, revision_old, revision_new
    FROM events_edit
    """
    republished_df = ingestion.republish_stored_edits(spark, any_dir)
    assert_same_rows(republished_df.drop("payload"), run_sql(any_dir, stored_edits_sql))
