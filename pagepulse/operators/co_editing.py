"""Find pairs of users who edit largely the same titles, using an exact set-similarity join.

Uses prefix filtering (Bayardo, Ma and Srikant, 2007): each user's titles are ordered by ascending
frequency, and similar users must share a title early in both lists, so only those prefixes are
joined. The most frequent titles sort last and generate no candidate pairs, but still count towards
the similarity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, least, lit, xxhash64

from pagepulse.functions.frames import require_columns
from pagepulse.operators.joins import join_lookup, disable_broadcast
from pagepulse.operators.ordered import with_preceding_aggregates
from pagepulse.runtime import materialize, scratch_tables

# Ensures floating-point error can only add candidate pairs, never drop a valid one.
_FLOAT_TOLERANCE = 1e-9


def find_co_editors(
    edits: DataFrame, min_shared: int = 3, min_similarity: float = 0.25
) -> DataFrame:
    """Find pairs of non-null users meeting the minimum shared title count and Jaccard similarity."""
    if min_shared < 1:
        raise ValueError("a pair must share at least one title")
    with scratch_tables(edits.sparkSession) as checkpoint:
        user_titles = checkpoint(
            require_columns(edits, "user").select("user", "title").dropna().distinct()
        )
        title_counts = user_titles.groupBy("user").agg(count("*").alias("titles"))
        editor_counts = user_titles.groupBy("title").agg(count("*").alias("editors"))
        # A title with a single editor counts towards set size but cannot be in any overlap.
        multi_editor_titles = join_lookup(
            user_titles, editor_counts.filter("editors > 1"), ["title"]
        )
        eligible_users = title_counts.filter(col("titles") >= min_shared)
        multi_editor_titles = checkpoint(
            join_lookup(multi_editor_titles, eligible_users, ["user"])
        )
        frequency_desc = [-col("editors"), xxhash64("title")]
        ranked_titles = materialize(
            with_preceding_aggregates(
                multi_editor_titles, ["user"], frequency_desc, sums={"later": lit(1)}
            ).select("user", "title", "titles", (col("later") + 1).alias("remaining"))
        )

    def prepare_join_side(df: DataFrame, suffix: str) -> DataFrame:
        rename_map = {
            column: f"{column}_{suffix}" for column in ("user", "titles", "remaining")
        }
        return disable_broadcast(df.withColumnsRenamed(rename_map))

    def can_meet_overlap(remaining: Column, min_overlap: Column) -> Column:
        return (remaining >= min_shared) & (remaining >= min_overlap - _FLOAT_TOLERANCE)

    # At a pair's rarest shared title, ``remaining`` is an upper bound on their overlap.
    prefixes = ranked_titles.filter(
        can_meet_overlap(col("remaining"), col("titles") * min_similarity)
    )
    size_sum = col("titles_a") + col("titles_b")
    overlap = col("shared_titles")
    required_overlap = size_sum * min_similarity / (1 + min_similarity)
    pair_cols = ["user_a", "user_b", "titles_a", "titles_b"]
    candidates = (
        prepare_join_side(prefixes, "a")
        .join(prepare_join_side(prefixes, "b"), "title")
        .filter("user_a < user_b")
        .filter(can_meet_overlap(least("remaining_a", "remaining_b"), required_overlap))
        .select(*pair_cols)
        .distinct()
    )
    titles = ranked_titles.select("user", "title")
    return (
        candidates.join(prepare_join_side(titles, "a"), "user_a")
        .join(prepare_join_side(titles, "b"), ["user_b", "title"], "left_semi")
        .groupBy(*pair_cols)
        .agg(count("*").alias("shared_titles"))
        .withColumn("similarity", overlap / (size_sum - overlap))
        .filter((overlap >= min_shared) & (col("similarity") >= min_similarity))
    )
