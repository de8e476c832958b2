"""Schema and parsing for the JSON payload of a change event.

Keys are case-sensitive. A missing, mistyped or out-of-range field is parsed as null without
affecting other fields. Numbers in string fields are coerced to strings. If the payload is not a
JSON object, every field is null.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    from_json,
    lit,
    schema_of_variant,
    struct,
    substring,
    try_element_at,
    try_parse_json,
    when,
)


class Field(NamedTuple):
    """A payload field: its dotted path, at most two keys deep, and its Spark type."""

    path: str
    type: str


# The declared event schema, keyed by output column name.
EVENT_FIELDS = {
    "change_time": Field("meta.dt", "string"),
    "change_id": Field("meta.id", "string"),
    "uri": Field("meta.uri", "string"),
    "event_id": Field("id", "bigint"),
    "type": Field("type", "string"),
    "title": Field("title", "string"),
    "user": Field("user", "string"),
    "wiki": Field("wiki", "string"),
    "bot": Field("bot", "boolean"),
    "old_length": Field("length.old", "int"),
    "new_length": Field("length.new", "int"),
    "revision_old": Field("revision.old", "bigint"),
    "revision_new": Field("revision.new", "bigint"),
    "log_type": Field("log_type", "string"),
    "log_action": Field("log_action", "string"),
}
DECLARED_KEYS = sorted(
    {field.path.partition(".")[0] for field in EVENT_FIELDS.values()}
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_flawed",
}
_UTC_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z\z"


def is_json(text: Column | str) -> Column:
    """Check whether ``text`` is a valid JSON value of any type; false for null input.

    Nearly all payloads are objects, which are validated without materialising their fields.
    """
    parsed = from_json(text, _build_payload_schema([]), _STRICT_JSON)
    valid_result = struct(lit(None).cast("string").alias("_flawed"))
    return parsed.eqNullSafe(valid_result) | _is_parseable_json(text)


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    types = {
        "STR": "string",
        "BOO": "boolean",
        "OBJ": "object",
        "ARR": "array",
        "VOI": "null",
    }
    type_by_prefix = create_map(*(lit(text) for pair in types.items() for text in pair))
    type_prefix = substring(schema_of_variant(value), 1, 3)
    return coalesce(try_element_at(type_by_prefix, type_prefix), lit("number"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a timestamp such as ``2025-03-31T08:15:00Z``, with optional fractional seconds.

    Return null for any other input.
    """
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def with_payload_fields(df: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Extract ``fields`` from the ``raw_json`` payload into columns, preserving every row.

    A well-formed payload is parsed once, and only for the requested fields. ``from_json`` is
    wrapped in ``explode`` because Spark would otherwise re-evaluate it in every filter on its
    result.
    """
    parse_expr = from_json(
        "raw_json", _build_payload_schema(fields.values()), _STRICT_JSON
    )
    parsed_df = df.select("*", explode(array(parse_expr)).alias("_payload"))
    # from_json marks both type mismatches and truncated JSON as corrupt, and returns partial
    # results for both. Only those few rows are reparsed to distinguish the two cases.
    is_parseable = col("_payload._flawed").isNull() | _is_parseable_json("raw_json")
    flagged_df = parsed_df.withColumn("_readable", is_parseable)
    return flagged_df.selectExpr(
        *(f"`{name}`" for name in df.columns),
        *(
            f"IF(_readable, {_build_field_expr(field)}, NULL) AS `{name}`"
            for name, field in fields.items()
        ),
    )


def _is_parseable_json(text: Column | str) -> Column:
    return try_parse_json(text).isNotNull()


def _build_payload_schema(fields: Iterable[Field]) -> str:
    ddl_by_parent = defaultdict(list)
    for field in fields:
        parent, _, name = field.path.rpartition(".")
        ddl_by_parent[parent].append(f"`{name}` {field.type}")
    top_level = ddl_by_parent.pop("", [])
    nested = [
        f"`{parent}` struct<{', '.join(ddl)}>" for parent, ddl in ddl_by_parent.items()
    ]
    return ", ".join([*top_level, *nested, "_flawed string"])


def _build_field_expr(field: Field) -> str:
    value = f"_payload.{field.path}"
    if field.type != "string":
        return value
    # from_json also coerces booleans, objects and arrays to strings, so check the original JSON
    # type of any value that could have been one of those.
    is_ambiguous = f"{value} IN ('true', 'false') OR left({value}, 1) IN ('{{', '[')"
    variant_type = (
        f"schema_of_variant(variant_get(try_parse_json(raw_json), '$.{field.path}'))"
    )
    return f"IF({is_ambiguous}, IF({variant_type} = 'STRING', {value}, NULL), {value})"
