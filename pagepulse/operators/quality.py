"""Data quality checks for malformed, late, missing or inconsistent messages and events."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    inline_outer,
    lit,
    map_entries,
    transform_values,
    try_parse_json,
    unix_millis,
    when,
)

from pagepulse.functions.clock import to_micros
from pagepulse.functions.frames import (
    checksum,
    require_columns,
    union_all,
    union_with_label,
)
from pagepulse.functions.payload import (
    DECLARED_KEYS,
    EVENT_FIELDS,
    Field,
    is_json,
    json_type,
    parse_utc_timestamp,
    with_payload_fields,
)
from pagepulse.functions.sizes import length_change
from pagepulse.functions.stats import sum_or_zero
from pagepulse.operators.events import (
    BASE_FIELDS,
    decode_messages,
    parse_distinct_messages,
    repartition_and_deduplicate,
    parse_events,
)
from pagepulse.operators.joins import disable_broadcast
from pagepulse.operators.ordered import with_previous
from pagepulse.operators.percentiles import exact_percentiles
from pagepulse.runtime import materialize
from pagepulse.tables import POSITION, TYPED_TABLES

ACCEPTED = "ok"

_JSON_OBJECT_START_PATTERN = r"\A\s*\{"


def validate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add a ``status``: 'ok' or the first validation failure."""
    deduplicated = repartition_and_deduplicate(decode_messages(messages))
    events = parse_events(deduplicated, [*BASE_FIELDS, "old_length", "new_length"])
    raw_json = col("raw_json")
    event_type = col("type")
    non_null_count = sum(col(name).isNotNull().cast("int") for name in BASE_FIELDS)
    is_missing_length = (
        event_type.isin("edit", "new") & col("new_length").isNull()
    ) | ((event_type == "edit") & col("old_length").isNull())
    status = (
        when(raw_json.isNull() | (raw_json == ""), "empty")
        .when((non_null_count == 0) & ~is_json(raw_json), "invalid_json")
        .when(
            (non_null_count == 0) & ~raw_json.rlike(_JSON_OBJECT_START_PATTERN),
            "not_object",
        )
        .when(non_null_count < len(BASE_FIELDS), "missing_field")
        .when(is_missing_length, "missing_length")
        .otherwise(ACCEPTED)
    )
    return events.select(
        *POSITION,
        "event_time",
        raw_json.cast("binary").alias("value"),
        status.alias("status")
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile the top-level keys and JSON types seen in payloads, flagging the declared keys.

    Each payload is reduced to its schema before deduplication, and messages are counted per schema
    before the keys are exploded into rows.
    """
    payload = try_parse_json("raw_json").try_cast("map<string, variant>")
    payload_schema = map_entries(
        transform_values(payload, lambda _, value: json_type(value))
    )
    schema_counts = (
        decode_messages(messages)
        .select(*POSITION, "event_time", payload_schema.alias("shape"))
        .distinct()
        .groupBy("shape")
        .agg(
            count("*").alias("messages"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    # With a non-outer ``inline``, Spark would infer a filter that parses every payload twice more.
    return (
        schema_counts.select("*", inline_outer("shape").alias("field", "kind"))
        .dropna(subset="field")
        .groupBy("field", "kind", col("field").isin(DECLARED_KEYS).alias("declared"))
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def namespace_activity(raw_archive: DataFrame) -> DataFrame:
    """Aggregate edits per wiki and namespace, using undeclared fields only in the raw archive."""
    fields = {
        name: EVENT_FIELDS[name]
        for name in ("type", "wiki", "old_length", "new_length")
    }
    fields |= {
        "namespace": Field("namespace", "int"),
        "minor": Field("minor", "boolean"),
    }
    edits = with_payload_fields(raw_archive, fields).filter(col("type") == "edit")
    return edits.groupBy("wiki", "namespace").agg(
        count("*").alias("edits"),
        count_if("minor").alias("minor_edits"),
        sum_or_zero(length_change()).alias("net_change"),
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing offsets in each partition without enumerating individual offsets."""
    offsets = materialize(
        messages.select("partition", "offset", "timestamp").distinct()
    )
    lag_columns = {"offset_before": "offset", "time_before": "timestamp"}
    lagged = with_previous(offsets, ["partition"], [col("offset")], lag_columns)
    gap_size = col("offset") - col("offset_before") - 1
    return lagged.filter(gap_size > 0).select(
        "partition",
        (col("offset_before") + 1).alias("first_missing"),
        (col("offset") - 1).alias("last_missing"),
        gap_size.alias("missing"),
        "time_before",
        col("timestamp").alias("time_after"),
    )


def capture_lag(
    messages: DataFrame, late_after: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Compute exact per-wiki percentiles of the lag in ms from change time to record timestamp.

    ``timed`` counts the messages whose payload has a valid change timestamp.
    """
    events = parse_distinct_messages(messages, ["wiki", "change_time"])
    lag_ms = unix_millis("event_time") - unix_millis(
        parse_utc_timestamp(col("change_time"))
    )
    counts = {
        "messages": lit(True),
        "timed": col("lag").isNotNull(),
        "late": col("lag") * 1000 > to_micros(late_after),
    }
    percents = {"median_ms": 50, "p95_ms": 95, "max_ms": 100}
    return exact_percentiles(
        events.withColumn("lag", lag_ms), ["wiki"], "lag", percents, counts
    )


def reconcile(
    base_table: DataFrame, typed_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find messages that are missing or differ between the base table and the typed tables.

    ``typed_tables`` is keyed by event type. Rows are compared by checksum to avoid shuffling their
    text columns.
    """
    shared_columns = ["event_time", "title", "user", "wiki"]
    # Put id first: a sort-merge join sorts fastest when the leading key has high cardinality.
    join_keys = ["id", "partition"]

    def select_with_checksum(df: DataFrame, *extra_columns: str) -> DataFrame:
        row_checksum = checksum(*shared_columns).alias("content")
        return require_columns(df, *shared_columns).select(
            *join_keys, *extra_columns, "event_time", row_checksum
        )

    base_rows = select_with_checksum(base_table, "type")
    typed_rows = union_with_label(
        {name: select_with_checksum(df) for name, df in typed_tables.items()}, "type"
    )
    missing_typed = (
        base_rows.filter(col("type").isin(*typed_tables))
        .join(disable_broadcast(typed_rows), [*join_keys, "type"], "left_anti")
        .withColumn("issue", lit("missing_typed"))
    )
    issue = (
        when(col("base_content").isNull(), "missing_base")
        .when(~col("base_type").eqNullSafe(col("type")), "wrong_type")
        .when(col("base_content") != col("content"), "differs")
    )
    base_lookup = base_rows.toDF(*join_keys, "base_type", "base_time", "base_content")
    mismatches = (
        typed_rows.join(disable_broadcast(base_lookup), join_keys, "left")
        .withColumns(
            {"issue": issue, "event_time": coalesce("base_time", "event_time")}
        )
        .dropna(subset="issue")
    )
    return (
        union_all([missing_typed, mismatches])
        .select(col("type").alias("table_name"), *POSITION, "issue", "event_time")
        .replace(
            {name: TYPED_TABLES[name].name for name in typed_tables},
            subset="table_name",
        )
    )
