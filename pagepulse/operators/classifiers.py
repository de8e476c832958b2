"""Random forest classifiers for bot detection and revert prediction."""

from collections.abc import Iterable

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    log2,
    signum,
    try_divide,
    unix_seconds,
    when,
)

from pagepulse.functions.clock import DAY, MINUTE, window_index
from pagepulse.functions.frames import require_columns
from pagepulse.functions.sizes import length_change
from pagepulse.operators.joins import join_lookup, disable_broadcast
from pagepulse.operators.ordered import with_preceding_aggregates, with_previous
from pagepulse.operators.reverts import (
    REVERTING_JOIN_KEY,
    REVERTED_JOIN_KEY,
    edit_order,
)
from pagepulse.runtime import materialize
from pagepulse.tables import PAGE

_EVENT_TYPES = ("edit", "categorize", "log", "new")
# Anonymous edits are attributed to an IPv4 or IPv6 address.
_IP_ADDRESS_PATTERN = (
    r"\A(\d{1,3}(\.\d{1,3}){3}|\p{XDigit}{0,4}(:\p{XDigit}{0,4}){2,7})\z"
)
# Sentinel for null features. It is below every real value so trees can isolate it with a split.
_MISSING_FEATURE_VALUE = -1e12
_MIN_EXAMPLES_PER_LEAF = 3


def user_behaviour(events: DataFrame) -> DataFrame:
    """Aggregate event volume, rate, types and exact distinct counts for each non-null user.

    ``minute_titles`` is the sum of distinct title counts over the user's active ``minutes``.
    """
    require_columns(events, "event_time", "type", "title", "user", "wiki", "bot")
    user_events = events.dropna(subset="user").withColumn(
        "minute", window_index("event_time", MINUTE)
    )
    minute_stats = user_events.groupBy("user", "minute").agg(
        count("*").alias("events"),
        count_distinct("title").alias("titles"),
        F.sum(col("bot").cast("int") * 2 - 1).alias("bot_votes"),
        *(count_if(col("type") == name).alias(name) for name in _EVENT_TYPES),
    )
    user_stats = minute_stats.groupBy("user").agg(
        count("*").alias("minutes"),
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        F.max("events").alias("peak"),
        F.sum("titles").alias("minute_titles"),
        *(F.sum(name).alias(name) for name in ("events", "bot_votes", *_EVENT_TYPES)),
    )
    return user_stats.join(
        user_events.groupBy("user").agg(count_distinct("wiki").alias("wikis")), "user"
    )


def bot_scores(events: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Estimate each non-null user's bot probability from event rate, types and title/wiki diversity.

    ``label`` is the majority vote of the user's bot flags, or null if they are all null. Users whose
    first event falls in a minute divisible by ``holdout_modulus`` are marked ``held_out`` and
    reserved for evaluation. Neither the bot flag nor the username is used as a feature.
    """
    event_count = col("events")
    active_minutes = col("minutes")
    features = [
        event_count,
        event_count / active_minutes,
        col("peak"),
        col("minute_titles") / active_minutes,
        col("minute_titles") / event_count,
        col("wikis") / event_count,
        (col("last_minute") - col("first_minute")) / event_count,
        *(col(name) / event_count for name in _EVENT_TYPES),
    ]
    users = materialize(
        user_behaviour(events).select(
            "user",
            (col("bot_votes") > 0).alias("label"),
            (col("first_minute") % holdout_modulus == 0).alias("held_out"),
            _predictor_array(features),
        )
    )
    train_df = users.filter(col("label").isNotNull() & ~col("held_out"))
    return _train_and_score(train_df, users).select(
        "user", "label", "held_out", "score"
    )


def revert_scores(edits: DataFrame, scored_days: int = 7) -> DataFrame:
    """Estimate the revert probability of each edit in the last ``scored_days`` UTC days.

    To avoid leakage, the model trains only on edits and reverts made before the scoring period,
    and features use only the current and preceding rows. ``reverted`` is the observed outcome.
    """
    require_columns(edits, "id", "event_time", "user", *PAGE)
    enriched_edits = materialize(_with_page_context(edits))
    sum_exprs = {"experience": lit(1)}
    enriched_edits = with_preceding_aggregates(
        enriched_edits, ["user"], edit_order(enriched_edits), sums=sum_exprs
    )
    length_delta = col("change")
    numeric_features = [
        length_delta,
        F.abs(length_delta),
        try_divide(length_delta * 10, col("old_length")),
        col("experience"),
        col("quiet_minutes"),
    ]
    boolean_features = [
        col("user").rlike(_IP_ADDRESS_PATTERN),
        col("restores_length"),
        col("follows_self"),
    ]
    last_day = edits.agg(window_index(F.max("event_time"), DAY)).scalar()

    def is_in_training_period(time_col: str) -> Column:
        return window_index(time_col, DAY) <= last_day - scored_days

    is_reverted = col("undone_at").isNotNull()
    examples = materialize(
        enriched_edits.select(
            "id",
            _predictor_array(
                [*map(_signed_bit_length, numeric_features), *boolean_features]
            ),
            is_reverted.alias("reverted"),
            (is_reverted & is_in_training_period("undone_at")).alias("label"),
            is_in_training_period("event_time").alias("past"),
        )
    )
    scored = _train_and_score(examples.filter("past"), examples.filter(~col("past")))
    return scored.select("id", "reverted", "score")


def _with_page_context(edits: DataFrame) -> DataFrame:
    """Add features comparing each edit to the page's previous edit, and its first revert time."""
    lag_cols = {
        f"previous_{name}": name for name in ("event_time", "user", "old_length")
    }
    lagged_edits = with_previous(edits, PAGE, edit_order(edits), lag_cols)
    first_reverts = (
        edits.dropna(subset=REVERTING_JOIN_KEY)
        .groupBy(*REVERTING_JOIN_KEY)
        .agg(F.min("event_time"))
        .toDF(*REVERTED_JOIN_KEY, "undone_at")
    )
    gap_seconds = unix_seconds("event_time") - unix_seconds("previous_event_time")
    context_cols = {
        "change": length_change(),
        "quiet_minutes": gap_seconds / 60,
        "restores_length": col("new_length") == col("previous_old_length"),
        "follows_self": col("user") == col("previous_user"),
        "undone_at": when(length_change() != 0, col("undone_at")),
    }
    joined = join_lookup(
        lagged_edits, disable_broadcast(first_reverts), REVERTED_JOIN_KEY, "left"
    )
    return joined.withColumns(context_cols).drop(
        *REVERTING_JOIN_KEY, "revision_new", *lag_cols
    )


def _signed_bit_length(amount: Column) -> Column:
    """Bucket a value by its signed bit length, so that most training examples become duplicates."""
    return signum(amount) * floor(log2(F.abs(amount) + 1))


def _predictor_array(features: Iterable[Column]) -> Column:
    imputed = (
        coalesce(feature.cast("double"), lit(_MISSING_FEATURE_VALUE))
        for feature in features
    )
    return array(*imputed).alias("predictors")


def _train_and_score(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Train a random forest on ``train_df`` and add its ``score`` to ``scoring_df``.

    The score is constant if ``train_df`` has fewer than two classes. Duplicate examples are merged
    into one weighted row, so each of the many training passes scans few rows.
    """
    label = col("label").cast("double").alias("label")
    weighted_examples = materialize(train_df.groupBy("predictors", label).count())
    class_counts = dict(weighted_examples.groupBy("label").sum("count").collect())
    if len(class_counts) < 2:
        return scoring_df.withColumn("score", lit(max(class_counts, default=0.0)))
    features = array_to_vector(col("predictors"))
    # Set the minimum leaf size by weight, since one merged row may represent an entire class.
    min_weight_fraction = min(_MIN_EXAMPLES_PER_LEAF / sum(class_counts.values()), 0.25)
    # Bootstrapping would drop all copies of a merged example at once, so only subsample features.
    forest = RandomForestClassifier(
        numTrees=24,
        maxDepth=6,
        featureSubsetStrategy="0.6",
        minWeightFractionPerNode=min_weight_fraction,
        weightCol="count",
        bootstrap=False,
        seed=1,
    )
    model = forest.fit(weighted_examples.withColumn("features", features))
    scored = model.transform(scoring_df.withColumn("features", features))
    return scored.withColumn("score", vector_to_array(col("probability"))[1])
