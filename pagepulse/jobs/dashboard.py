"""Dashboard datasets, built only from the stored result tables."""

from pagepulse.jobs.analytics import (
    ANOMALIES,
    EDIT_WARS,
    TRENDING,
    USER_ACTIVITY,
    WIKI_COUNTS,
)
from pagepulse.operators import reports
from pagepulse.runtime import run_concurrently
from pagepulse.sources.store import Store
from pagepulse.tables import Table


def _define_ranking_table(name: str, schema: str) -> Table:
    return Table(f"dashboard_{name}", f"rank int, {schema}", key=("rank",))


OVERVIEW = Table(
    "dashboard_overview", "total_events bigint, active_users bigint, wikis bigint"
)
TOP_WIKIS = _define_ranking_table("events_per_wiki", WIKI_COUNTS.schema)
TOP_TITLES = _define_ranking_table(
    "trending_titles", "title string, edit_count bigint, trending_windows bigint"
)
TOP_WINDOWS = _define_ranking_table("trending_windows", TRENDING.schema)
TOP_WARS = _define_ranking_table("edit_wars", EDIT_WARS.schema)
TOP_ANOMALIES = _define_ranking_table(
    "anomalies",
    "wiki string, event_time timestamp, title string, user string, z_score double",
)

RANKINGS = (TOP_WIKIS, TOP_TITLES, TOP_WINDOWS, TOP_WARS, TOP_ANOMALIES)
DASHBOARD_INPUTS = (WIKI_COUNTS, USER_ACTIVITY, TRENDING, EDIT_WARS, ANOMALIES)


def run_dashboard(store: Store, limit: int = reports.REPORT_ROWS) -> None:
    """Write the overview metrics and one dataset of up to ``limit`` rows per chart or table."""
    wiki_counts, user_activity, trending, edit_wars, anomalies = map(
        store.read, DASHBOARD_INPUTS
    )
    datasets = {
        OVERVIEW: reports.overview(wiki_counts, user_activity),
        TOP_WIKIS: reports.busiest_wikis(wiki_counts, limit),
        TOP_TITLES: reports.top_trending_titles(trending, limit),
        TOP_WINDOWS: reports.top_trending_windows(trending, limit),
        TOP_WARS: reports.top_edit_wars(edit_wars, limit),
        TOP_ANOMALIES: reports.top_anomalies(anomalies, limit),
    }
    run_concurrently(
        store.spark, lambda table: store.replace(table, datasets[table]), datasets
    )
