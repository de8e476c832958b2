"""Run configuration: detection thresholds and time periods."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class Thresholds:
    """Detection thresholds. All bounds are exclusive.

    Attributes:
        suspicious_bytes: Number of changed bytes above which an edit is oversized.
        anomaly_z: Edit size z-score above which an edit is anomalous.
        trending_window: Window duration for detecting trending titles.
        trending_events: Event count per window above which a title is trending.
        war_window: Window duration for detecting edit wars.
        war_users: Distinct user count that an edit war must exceed.
        war_edits: Event count that an edit war must exceed.
        revert_tolerance: Size difference below which consecutive edits suggest a revert.
        user_clusters: Number of k-means clusters fitted to the users' mean edit sizes.
    """

    suspicious_bytes: int = 5000
    anomaly_z: float = 3.0
    trending_window: timedelta = timedelta(minutes=10)
    trending_events: int = 5
    war_window: timedelta = timedelta(minutes=5)
    war_users: int = 3
    war_edits: int = 8
    revert_tolerance: int = 50
    user_clusters: int = 2

    def __post_init__(self) -> None:
        if min(self.trending_window, self.war_window) <= timedelta(0):
            raise ValueError("windows must have a positive width")
        if self.user_clusters < 2:
            raise ValueError("k-means needs at least two clusters")


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class Period:
    """A half-open time interval ``[since, until)``; ``None`` leaves that side unbounded."""

    since: datetime | None = None
    until: datetime | None = None

    def __post_init__(self) -> None:
        if any(bound and bound.tzinfo is None for bound in (self.since, self.until)):
            raise ValueError("the ends of a period need a time zone")
        if self.since and self.until and self.since > self.until:
            raise ValueError(
                f"period starts at {self.since}, after its end {self.until}"
            )

    @classmethod
    def of_days(cls, start_date: date, days: int = 1) -> "Period":
        """Create a period of whole UTC days starting on ``start_date``."""
        return cls(midnight(start_date), midnight(start_date + timedelta(days=days)))

    @classmethod
    def of_micros(cls, start: int, end: int) -> "Period":
        """Create a period from ``start`` to ``end`` inclusive, given in epoch microseconds."""
        return cls(
            *(_EPOCH + timedelta(microseconds=bound) for bound in (start, end + 1))
        )

    def padded_by(self, margin: timedelta) -> "Period":
        """Return the period extended by ``margin`` on both sides."""
        return Period(
            self.since and self.since - margin, self.until and self.until + margin
        )

    def widened_to(self, width: timedelta) -> "Period":
        """Return the period with its bounds rounded outward to epoch-aligned window boundaries."""
        return Period(
            self.since and self.since.astimezone(UTC) - (self.since - _EPOCH) % width,
            self.until and self.until.astimezone(UTC) + (_EPOCH - self.until) % width,
        )

    def contains(self, column: str) -> Column:
        """Build a range filter on a timestamp column in a form that allows predicate pushdown."""
        predicate = lit(True)
        if self.since:
            predicate &= col(column) >= self.since
        if self.until:
            predicate &= col(column) < self.until
        return predicate

    def touches(self, day: date) -> bool:
        """Return whether the period overlaps the given UTC day."""
        start = midnight(day)
        ends_before = self.since is not None and start + timedelta(days=1) <= self.since
        starts_after = self.until is not None and start >= self.until
        return not (ends_before or starts_after)


ALL_TIME = Period()
EMPTY_PERIOD = Period(_EPOCH, _EPOCH)


def midnight(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime.combine(day, time.min, UTC)
