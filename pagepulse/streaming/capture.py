"""Capture job that publishes feed lines to the message log."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pagepulse.operators.feed import extract_payloads, split_payloads
from pagepulse.runtime import cached
from pagepulse.sources.feed import assign_line_numbers
from pagepulse.sources.message_log import MessageLog
from pagepulse.sources.store import Store
from pagepulse.streaming.runner import StreamConfig
from pagepulse.tables import MESSAGES

REJECTED_PAYLOADS = replace(MESSAGES, name="rejected_payloads")


def start_capture(
    lines: DataFrame, log: MessageLog, quarantine: Store, progress: StreamConfig
) -> StreamingQuery:
    """Publish valid JSON payloads and quarantine the rest without failing the stream.

    Rejected payloads use the message schema, so they can be published once they are fixed.
    ``quarantine`` also stores the line numbers assigned to the files of a text feed, so a given
    log must always be captured with the same quarantine store.
    """

    def capture_batch(batch: DataFrame, _batch_id: int) -> None:
        with (
            assign_line_numbers(batch, quarantine) as numbered_lines,
            cached(extract_payloads(numbered_lines)) as payloads,
        ):
            messages, rejected = split_payloads(payloads)
            quarantine.insert_missing(REJECTED_PAYLOADS, rejected)
            log.publish(messages)

    return progress.start(lines.writeStream.foreachBatch(capture_batch))
