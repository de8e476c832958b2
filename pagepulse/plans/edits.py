"""Queries on edit sizes and reverts."""

from pyspark.sql import DataFrame, SparkSession

from pagepulse.operators import backtest, edits, reverts
from pagepulse.operators.events import EDIT_FIELDS
from pagepulse.plans.inputs import read
from pagepulse.plans.shared_sql import SCORED_EDITS, SIZED_EDITS
from pagepulse.tables import EVENTS_EDIT


def suspicious_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits that change a page's length by more than 5000 bytes.

    Page blanking and large text insertions are the most common forms of vandalism.
    """
    return edits.suspicious_edits(read(spark, data_dir, EVENTS_EDIT))


SUSPICIOUS_EDITS_SQL = f"""
SELECT wiki, event_time, title, "user", size_diff FROM {SIZED_EDITS} WHERE size_diff > 5000
"""


def edit_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and standard deviation of all edit sizes.

    These statistics are the baseline for anomaly scoring.
    """
    return edits.size_stats(read(spark, data_dir, EVENTS_EDIT))


EDIT_SIZE_STATS_SQL = f"""
SELECT count(size_diff) AS sized_edits, avg(size_diff) AS mean, stddev_samp(size_diff) AS std
FROM {SIZED_EDITS}
"""


def edit_size_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits whose size has a z-score above 3 across all edits.

    Unlike the fixed threshold of ``suspicious_edits``, this one adapts to the data.
    """
    return edits.size_anomalies(read(spark, data_dir, EVENTS_EDIT))


EDIT_SIZE_ANOMALIES_SQL = f"""
SELECT wiki, event_time, title, "user", z_score FROM {SCORED_EDITS} WHERE z_score > 3
"""


def anomalies_per_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits whose size has a z-score above 3 within their wiki.

    A normal size on a wiki with long articles can be an outlier on a wiki with short entries.
    """
    return edits.wiki_size_anomalies(read(spark, data_dir, EVENTS_EDIT))


ANOMALIES_PER_WIKI_SQL = f"""
SELECT id, wiki, event_time, title, "user", size_diff,
    avg(size_diff) OVER (PARTITION BY wiki) AS wiki_mean,
    stddev_samp(size_diff) OVER (PARTITION BY wiki) AS wiki_std,
    (size_diff - wiki_mean) / nullif(wiki_std, 0) AS z_score
FROM {SIZED_EDITS} QUALIFY z_score > 3
"""


def revert_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits whose size is within 50 bytes of the previous edit to the same title.

    A revert is about the same size as the edit it undoes, so this heuristic needs no revision IDs.
    """
    return reverts.revert_candidates(read(spark, data_dir, EVENTS_EDIT)).select(
        "id",
        "title",
        "event_time",
        "user",
        "wiki",
        *EDIT_FIELDS,
        "size_diff",
        "prev_diff",
    )


REVERT_CANDIDATES_SQL = f"""
SELECT id, title, event_time, "user", wiki, old_length, new_length, revision_old, revision_new,
    size_diff, prev_diff
FROM {SCORED_EDITS} WHERE abs(size_diff - prev_diff) < 50
"""


def confirmed_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits that restore the length a page had before the revision they replace.

    Matching on revision IDs rather than timestamps gives few false positives and identifies the
    reverted user.
    """
    return reverts.confirmed_reverts(read(spark, data_dir, EVENTS_EDIT))


CONFIRMED_REVERTS_SQL = f"""
SELECT b.id, b.wiki, b.title, b.event_time, b."user",
    a.id AS reverted_id, a."user" AS reverted_user, a.change AS undone_change
FROM events_edit b JOIN {SIZED_EDITS} a
    ON a.wiki = b.wiki AND a.title = b.title AND a.revision_new = b.revision_old
    AND a.old_length = b.new_length AND a.change <> 0 AND a.id <> b.id
QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY a.id) = 1
"""


def mutual_revert_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who have reverted each other.

    One-way reverts are mostly patrolling; mutual reverts suggest a dispute.
    """
    return reverts.mutual_revert_pairs(read(spark, data_dir, EVENTS_EDIT))


MUTUAL_REVERT_PAIRS_SQL = f"""
SELECT least("user", reverted_user) AS user_a, greatest("user", reverted_user) AS user_b,
    count(*) FILTER ("user" < reverted_user) AS a_reverts_b,
    count(*) FILTER ("user" > reverted_user) AS b_reverts_a,
    count(DISTINCT (wiki, title)) AS pages
FROM ({CONFIRMED_REVERTS_SQL}) WHERE "user" <> reverted_user
GROUP BY ALL HAVING a_reverts_b > 0 AND b_reverts_a > 0
"""


def revert_delay_by_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 95th percentile time to revert per wiki, over reverted edits.

    A long delay means that bad edits stay visible, and that the wiki needs more patrollers.
    """
    return reverts.revert_delays(read(spark, data_dir, EVENTS_EDIT))


REVERT_DELAY_BY_WIKI_SQL = f"""
WITH delays AS (
    SELECT r.wiki, epoch_ms(r.event_time) - epoch_ms(undone.event_time) AS delay
    FROM ({CONFIRMED_REVERTS_SQL}) r JOIN events_edit undone ON undone.id = r.reverted_id
)
SELECT wiki, count(*) AS reverts, list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_ms,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_ms
FROM delays GROUP BY wiki
"""


def revert_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reverts that are a user's fourth or later on the same page within 24 hours.

    Many wikis allow three reverts a day and treat any more as edit warring.
    """
    return reverts.revert_limit_breaches(read(spark, data_dir, EVENTS_EDIT))


REVERT_LIMIT_BREACHES_SQL = f"""
WITH reverts AS (
    SELECT id, wiki, title, event_time, "user" FROM ({CONFIRMED_REVERTS_SQL})
    WHERE "user" IS DISTINCT FROM reverted_user
)
SELECT r.*, count(*) AS recent_reverts
FROM reverts r JOIN reverts earlier USING (wiki, title, "user")
WHERE earlier.event_time > r.event_time - INTERVAL 24 HOUR
    AND (earlier.event_time, earlier.id) <= (r.event_time, r.id)
GROUP BY ALL HAVING count(*) > 3
"""


def detector_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the suspicious-edit and revert rules at every threshold.

    Revision history provides ground truth on reverts, which can be used to tune the thresholds.
    """
    return backtest.backtest_thresholds(read(spark, data_dir, EVENTS_EDIT))


DETECTOR_THRESHOLD_BACKTEST_SQL = f"""
WITH undos AS (
    SELECT a.id AS undone, b.id AS undoing FROM events_edit a JOIN events_edit b USING (wiki, title)
    WHERE b.revision_old = a.revision_new AND b.new_length = a.old_length
        AND a.old_length <> a.new_length AND a.id <> b.id
), cases AS (
    SELECT 'suspicious' AS detector, size_diff AS measure,
        id IN (SELECT undone FROM undos) AS target
    FROM {SCORED_EDITS}
    UNION ALL
    SELECT 'revert', abs(size_diff - prev_diff), id IN (SELECT undoing FROM undos)
    FROM {SCORED_EDITS}
), tried AS (
    SELECT detector, measure AS threshold FROM cases WHERE measure IS NOT NULL
    UNION SELECT 'suspicious', 5000 UNION SELECT 'revert', 50
), judged AS (
    SELECT *, if(detector = 'suspicious', measure > threshold, measure < threshold) AS flag
    FROM tried LEFT JOIN cases USING (detector)
)
SELECT detector, threshold, count(*) FILTER (flag) AS flagged, count(*) FILTER (target) AS targets,
    count(*) FILTER (flag AND target) AS hits,
    hits / nullif(flagged, 0) AS "precision", hits / nullif(targets, 0) AS recall
FROM judged GROUP BY detector, threshold
"""
