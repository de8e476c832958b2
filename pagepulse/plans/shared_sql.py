"""DuckDB subqueries shared by multiple queries."""


def _json_field_sql(path: str, json_types: str, sql_type: str) -> str:
    cast_expr = f"TRY_CAST(json_extract_string(payload, '$.{path}') AS {sql_type})"
    return f"CASE WHEN json_type(payload, '$.{path}') IN ({json_types}) THEN {cast_expr} END"


_INTEGER_JSON_TYPES = "'BIGINT', 'UBIGINT'"
_TEXT_JSON_TYPES = f"'VARCHAR', 'DOUBLE', {_INTEGER_JSON_TYPES}"


def parsed_events_sql(relation: str) -> str:
    """Build SQL that adds the payload fields parsed from ``raw_json`` to a table or subquery."""
    return f"""(
    SELECT *,
        {_json_field_sql("meta.dt", _TEXT_JSON_TYPES, "VARCHAR")} AS change_time,
        {_json_field_sql("meta.id", _TEXT_JSON_TYPES, "VARCHAR")} AS change_id,
        {_json_field_sql("id", _INTEGER_JSON_TYPES, "BIGINT")} AS event_id,
        {_json_field_sql("type", _TEXT_JSON_TYPES, "VARCHAR")} AS type,
        {_json_field_sql("title", _TEXT_JSON_TYPES, "VARCHAR")} AS title,
        {_json_field_sql("user", _TEXT_JSON_TYPES, "VARCHAR")} AS "user",
        {_json_field_sql("wiki", _TEXT_JSON_TYPES, "VARCHAR")} AS wiki,
        {_json_field_sql("bot", "'BOOLEAN'", "BOOLEAN")} AS bot,
        {_json_field_sql("length.old", _INTEGER_JSON_TYPES, "INT")} AS old_length,
        {_json_field_sql("length.new", _INTEGER_JSON_TYPES, "INT")} AS new_length,
        {_json_field_sql("revision.old", _INTEGER_JSON_TYPES, "BIGINT")} AS revision_old,
        {_json_field_sql("revision.new", _INTEGER_JSON_TYPES, "BIGINT")} AS revision_new,
        {_json_field_sql("log_type", _TEXT_JSON_TYPES, "VARCHAR")} AS log_type,
        {_json_field_sql("log_action", _TEXT_JSON_TYPES, "VARCHAR")} AS log_action,
        {_json_field_sql("namespace", _INTEGER_JSON_TYPES, "INT")} AS namespace,
        {_json_field_sql("minor", "'BOOLEAN'", "BOOLEAN")} AS minor,
        {_json_field_sql("comment", _TEXT_JSON_TYPES, "VARCHAR")} AS comment
    FROM (SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json END AS payload FROM {relation})
)"""


def trending_windows_sql(relation: str, page_key: str = "title") -> str:
    """Build SQL for the ten-minute windows in which a page has more than five rows in ``relation``."""
    return f"""(
    SELECT {page_key}, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
        count(*) AS edit_count
    FROM {relation} GROUP BY ALL HAVING count(*) > 5
)"""


WAR_WINDOW = "time_bucket(INTERVAL 5 MINUTE, event_time)"


def edit_wars_sql(relation: str, page_key: str = "title") -> str:
    """Build SQL for the five-minute windows in which a page exceeds the edit-war thresholds."""
    return f"""(
    SELECT {page_key}, {WAR_WINDOW} AS window_start,
        count(DISTINCT "user") AS unique_users, count(*) AS total_edits
    FROM {relation} GROUP BY ALL HAVING unique_users > 3 AND total_edits > 8
)"""


UTC_DAY = "(event_time AT TIME ZONE 'UTC')::DATE"

CHANGED_AT = r"""CASE
    WHEN regexp_full_match(change_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z')
    THEN TRY_CAST(change_time AS TIMESTAMPTZ) END"""

_DECODED_COLUMNS = """"partition", "offset" AS id, "timestamp" AS event_time, decode(value) AS raw_json"""
DELIVERIES = parsed_events_sql(f"(SELECT {_DECODED_COLUMNS} FROM change_messages)")
DISTINCT_MESSAGES = parsed_events_sql(
    f"(SELECT DISTINCT {_DECODED_COLUMNS} FROM change_messages)"
)

FEED_PAYLOADS = """(
    SELECT line_no, received_at, value[7:] AS payload, json_valid(value[7:]) AS valid
    FROM feed_lines WHERE starts_with(value, 'data: ')
)"""

SIZED_EDITS = """(
    SELECT *, new_length::BIGINT - old_length AS change, abs(change) AS size_diff FROM events_edit
)"""

SCORED_EDITS = f"""(
    SELECT *,
        (size_diff - avg(size_diff) OVER ()) / nullif(stddev_samp(size_diff) OVER (), 0) AS z_score,
        lag(size_diff) OVER (PARTITION BY title ORDER BY event_time, id) AS prev_diff
    FROM {SIZED_EDITS}
)"""

WAR_EVENTS = f"""(
    SELECT w.title, w.window_start, e."user"
    FROM events_base e JOIN {edit_wars_sql("events_base")} w
        ON e.title IS NOT DISTINCT FROM w.title AND {WAR_WINDOW} = w.window_start
)"""
