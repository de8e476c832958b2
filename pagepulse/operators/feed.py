"""Parse server-sent event (SSE) lines into messages and compute feed health metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, sha2, substr, unhex, when

from pagepulse.functions.clock import HOUR, window_start
from pagepulse.functions.payload import is_json

# The prefix of payload lines, and the marker line sent when a connection opens.
DATA_PREFIX = "data: "
CONNECTED_MARKER = ":ok"


def line_payload() -> Column:
    """Extract the payload from the line in ``value``, or return null for non-data lines."""
    line = col("value")
    return when(line.startswith(DATA_PREFIX), substr(line, lit(len(DATA_PREFIX) + 1)))


def extract_payloads(lines: DataFrame) -> DataFrame:
    """Return one row per data line, with its ``payload`` and a ``valid`` JSON flag.

    Each line is validated independently; multi-line payloads are not reassembled.
    """
    return (
        lines.filter(col("value").startswith(DATA_PREFIX))
        .select("line_no", "received_at", line_payload().alias("payload"))
        .withColumn("valid", is_json("payload"))
    )


def split_payloads(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split extracted payloads into valid messages to publish and invalid ones to quarantine.

    The line number is used as the offset, so reprocessing a line produces the same message.
    """
    message_cols = (
        lit(0).alias("partition"),
        col("line_no").alias("offset"),
        col("received_at").alias("timestamp"),
        col("payload").cast("binary").alias("value"),
    )
    is_valid = col("valid")
    return payloads.filter(is_valid).select(*message_cols), payloads.filter(
        ~is_valid
    ).select(*message_cols)


def feed_health(lines: DataFrame) -> DataFrame:
    """Count lines, connections, payloads, rejected payloads and duplicate payloads per hour.

    Payloads are compared by SHA-256 digest to avoid shuffling their text, and are pre-aggregated
    by hour and digest before finding each digest's first occurrence.
    """
    payload = line_payload()
    digest_counts = lines.groupBy(
        window_start("received_at", HOUR).alias("hour_start"),
        when(is_json(payload), unhex(sha2(payload, 256))).alias("digest"),
    ).agg(
        count("*").alias("lines"),
        count_if(col("value") == CONNECTED_MARKER).alias("connections"),
        count_if(col("value").startswith(DATA_PREFIX)).alias("payloads"),
        F.min("line_no").alias("first_line"),
    )
    has_first_occurrence = col("first_line") == F.min("first_line").over(
        Window.partitionBy("digest")
    )
    is_valid = col("digest").isNotNull()
    payload_count = col("payloads")
    digest_metrics = digest_counts.withColumns(
        {
            "rejected": when(is_valid, 0).otherwise(payload_count),
            "resent": when(
                is_valid, payload_count - has_first_occurrence.cast("int")
            ).otherwise(0),
        }
    )
    metric_cols = ("lines", "connections", "payloads", "rejected", "resent")
    return digest_metrics.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
