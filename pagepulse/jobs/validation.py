"""Job that validates messages and quarantines those the analyses cannot fully use."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pagepulse.operators.quality import ACCEPTED, validate_messages
from pagepulse.runtime import cached
from pagepulse.sources.extent import compute_scan_bounds
from pagepulse.sources.store import Store
from pagepulse.tables import event_table

ACCEPTED_MESSAGES = event_table("accepted_messages", "value binary")
QUARANTINED_MESSAGES = event_table(
    "quarantined_messages", "value binary, status string"
)


def run_validation(messages: DataFrame, store: Store) -> None:
    """Store valid messages and quarantine the rest with their raw value and rejection reason."""
    with cached(validate_messages(messages)) as validated:
        is_valid = col("status") == ACCEPTED
        bounds = compute_scan_bounds(validated, ACCEPTED_MESSAGES, gathered=True)
        store.insert_missing(QUARANTINED_MESSAGES, validated.filter(~is_valid), bounds)
        store.insert_missing(ACCEPTED_MESSAGES, validated.filter(is_valid), bounds)
