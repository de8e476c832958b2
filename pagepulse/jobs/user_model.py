"""Jobs that train a model to cluster users by edit size and score new users with it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pagepulse.operators.clustering import SizeClusters, assign_size_clusters
from pagepulse.operators.events import parse_distinct_messages
from pagepulse.operators.joins import join_lookup
from pagepulse.operators.users import mean_edit_sizes
from pagepulse.sources.file_store import FileStore
from pagepulse.tables import Table

_TRAINING_USERS = Table("training_users", "user string, avg_diff double", key=("user",))


def train_user_model(edits: DataFrame, path: str, k: int = 2) -> None:
    """Cluster the users in ``edits`` and save the model and training users to a new directory."""
    model_store = FileStore(edits.sparkSession, path)
    if model_store.exists(_TRAINING_USERS):
        raise FileExistsError(f"{path} already holds a model")
    model_store.replace(_TRAINING_USERS, mean_edit_sizes(edits))
    model = SizeClusters.fit(model_store.read(_TRAINING_USERS), k)
    if model is not None:
        model.save(f"{path}/kmeans")


def score_users(messages: DataFrame, path: str) -> DataFrame:
    """Score the users with edits in ``messages`` using the model at ``path``, without refitting.

    ``known`` indicates whether the user was in the training set. If the training set was empty,
    ``cluster`` and ``centre`` are null.
    """
    model_store = FileStore(messages.sparkSession, path)
    if not model_store.exists(_TRAINING_USERS):
        raise FileNotFoundError(f"{path} holds no model")
    known_users = model_store.read(_TRAINING_USERS).select(
        "user", lit(True).alias("known")
    )
    model = None if known_users.isEmpty() else SizeClusters.load(f"{path}/kmeans")
    events = parse_distinct_messages(
        messages, ["type", "user", "old_length", "new_length"]
    )
    users = mean_edit_sizes(events.filter(col("type") == "edit"))
    users = join_lookup(users, known_users, ["user"], "left").fillna({"known": False})
    return assign_size_clusters(model, users)
