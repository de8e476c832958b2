"""Tests for the bot and revert classifiers, evaluated on held-out data."""

import pytest
from pyspark.sql.functions import col, when

from pagepulse.operators.classifiers import bot_scores, revert_scores, user_behaviour
from pagepulse.plans import learning
from pagepulse.sources.export import ParquetExport
from pagepulse.tables import EVENTS_EDIT
from tests.support import (
    assert_same_rows,
    time_at,
    make_edits_df,
    make_events_df,
    collect_sorted_rows,
    run_sql,
    make_sized_edit,
    collect_column_values,
)


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    assert min(positives, negatives) >= 30
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_every_non_null_user_has_label_and_bot_score(spark, any_dir):
    labels_sql = """
    SELECT "user",
        CASE WHEN count(bot) > 0 THEN count(*) FILTER (bot) > count(*) FILTER (NOT bot) END
            AS label,
        minute(min(event_time) AT TIME ZONE 'UTC') % 5 = 0 AS held_out
    FROM events_base WHERE "user" IS NOT NULL GROUP BY ALL
    """
    scored = learning.bot_likelihood(spark, any_dir).toArrow()
    assert_same_rows(scored.drop_columns("score"), run_sql(any_dir, labels_sql))
    assert all(0 <= score <= 1 for score in collect_column_values(scored, "score"))


def test_bot_score_meets_auc_threshold_on_held_out_users(spark, data_root):
    scored = learning.bot_likelihood(spark, str(data_root / "sf0.1"))
    held_out = scored.where("held_out AND label IS NOT NULL").toPandas()
    assert area_under_roc(held_out.score, held_out.label) >= 0.85


def test_bot_score_is_constant_when_training_set_has_no_bots(spark):
    rows = [
        {"user": f"u{n}", "bot": n == 5, "event_time": time_at(minutes=n)}
        for n in range(1, 8)
    ]
    assert set(
        collect_column_values(bot_scores(make_events_df(spark, rows)), "score")
    ) == {0.0}


def test_distinct_count_features_are_exact_at_high_cardinality(spark):
    rows = (
        {"user": "busy", "wiki": f"w{n % 500}", "title": f"t{n % 700}"}
        for n in range(1400)
    )
    assert collect_sorted_rows(
        user_behaviour(make_events_df(spark, rows)), "wikis", "minute_titles"
    ) == [(500, 700)]


def test_separable_classes_score_near_zero_and_one(spark):
    rows = (
        {"user": f"u{n}", "bot": n < 500, "type": "log" if n < 500 else "edit"}
        for n in range(1000)
    )
    scored = bot_scores(
        make_events_df(
            spark, ({**row, "event_time": time_at(minutes=1)} for row in rows)
        )
    )
    (_, human_score), (_, bot_score) = collect_sorted_rows(
        scored.select("label", "score").distinct()
    )
    assert human_score < 0.1 and bot_score > 0.9


def test_every_edit_in_last_week_has_label_and_revert_risk(spark, any_dir):
    labels_sql = """
    WITH dated AS (SELECT *, (event_time AT TIME ZONE 'UTC')::DATE AS day FROM events_edit)
    SELECT id, EXISTS (
        FROM events_edit u WHERE u.wiki = e.wiki AND u.title = e.title AND u.id <> e.id
            AND u.revision_old = e.revision_new AND u.new_length = e.old_length
            AND e.old_length <> e.new_length
    ) AS reverted
    FROM dated e WHERE day >= (SELECT max(day) - 6 FROM dated)
    """
    scored = learning.revert_risk(spark, any_dir).toArrow()
    assert_same_rows(scored.drop_columns("score"), run_sql(any_dir, labels_sql))
    assert all(0 <= score <= 1 for score in collect_column_values(scored, "score"))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_revert_risk_meets_auc_threshold(spark, data_root, scale):
    scored = learning.revert_risk(spark, str(data_root / scale)).toPandas()
    assert area_under_roc(scored.score, scored.reverted) >= 0.7


def test_revert_risk_has_no_leakage_from_future_edits(spark, sample_dir):
    edits = ParquetExport(spark, sample_dir).read(EVENTS_EDIT)
    is_future = col("event_time") >= time_at(days=25)
    masked_edits = edits.withColumns(
        {name: when(~is_future, col(name)) for name in ("user", "title", "new_length")}
    )
    past_ids = edits.where(~is_future).select("id")
    scores = [
        revert_scores(df).join(past_ids, "id").drop("reverted")
        for df in (edits, masked_edits)
    ]
    assert not scores[0].isEmpty()
    assert_same_rows(*scores)


def test_revert_risk_is_constant_when_no_edits_are_reverted(spark):
    edits = make_edits_df(
        spark, (make_sized_edit(n, event_time=time_at(days=n)) for n in range(10))
    )
    assert collect_sorted_rows(revert_scores(edits)) == [
        (n, False, 0.0) for n in range(3, 10)
    ]
