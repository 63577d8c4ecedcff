"""Decode raw messages into typed columns in batch or streaming DataFrames. Malformed messages never raise errors.

Each decoder reads the ``payload`` column, as a string or UTF-8 bytes, and appends its fields to the existing columns.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.functions.events import is_kind
from punctuality.functions.parsing import day_label, parse_as, parse_time
from punctuality.schemas import (
    AIRPORT_SCHEMA,
    ARRIVAL,
    DELAY_CAUSES,
    DEPARTURE,
    EVENT_SCHEMA,
    EVENT_TIME,
    Schema,
    to_ddl,
    to_json_key,
)

# The CSV feed has numeric flight numbers and inconsistently formatted flags. Its delay causes are not parsed.
CSV_EVENT_SCHEMA: Schema = {
    **{
        column: dtype
        for column, dtype in EVENT_SCHEMA.items()
        if column not in {f"{cause}_delay" for cause in DELAY_CAUSES}
    },
    "flight_number": "int",
    "diverted": "string",
    "cancelled": "string",
}

# All 25 fields of the CSV feed, with the flags parsed as booleans.
FULL_CSV_EVENT_SCHEMA: Schema = {**EVENT_SCHEMA, "flight_number": "int"}

_FIELD_POSITIONS = {column: position for position, column in enumerate(EVENT_SCHEMA)}
_SENTINEL_KEY = "_end"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_fields(messages: DataFrame, output_col: str) -> DataFrame:
    """Add each line's fields as a string array. Lines are split on every comma, including quoted ones."""
    return messages.select(
        "*", _evaluate_once(F.split(_payload_text(), ",")).alias(output_col)
    )


def decode_csv_events(
    messages: DataFrame, layout: Schema = CSV_EVENT_SCHEMA
) -> DataFrame:
    """Add the event fields in ``layout``, parsed as their declared types, and each line's ``field_count``.

    Missing and unparseable fields are null; extra fields are ignored.
    """
    tokenized = split_fields(messages, "_fields")
    fields = (
        parse_as(F.get("_fields", _FIELD_POSITIONS[column]), dtype).alias(column)
        for column, dtype in layout.items()
    )
    return tokenized.select(
        *messages.columns, *fields, F.array_size("_fields").alias("field_count")
    )


def decode_json_events(
    messages: DataFrame, fields: Iterable[str] = EVENT_SCHEMA
) -> DataFrame:
    """Add the 25 event fields. A missing key or type mismatch nulls that field; malformed JSON nulls all fields.

    Spark does not prune this parser's schema, so jobs that need only a few fields should list them in ``fields``.
    """
    return _decode_json(messages, {field: EVENT_SCHEMA[field] for field in fields})


def decode_json_airports(messages: DataFrame) -> DataFrame:
    """Add the 14 airport fields, using the same parsing rules as ``decode_json_events``."""
    return _decode_json(messages, AIRPORT_SCHEMA)


def unify_feeds(csv_messages: DataFrame, json_messages: DataFrame) -> DataFrame:
    """Decode and union both feeds using the JSON feed's types, adding the source ``feed`` and ``event_date``."""
    csv_events = decode_csv_events(csv_messages, FULL_CSV_EVENT_SCHEMA).drop(
        "field_count"
    )
    csv_events = csv_events.withColumns(
        {"flight_number": F.col("flight_number").cast("string"), "feed": F.lit("csv")}
    )
    json_events = decode_json_events(json_messages).withColumn("feed", F.lit("json"))
    return csv_events.unionByName(json_events).withColumn(
        "event_date", F.col(EVENT_TIME).cast("date")
    )


def label_event_days(messages: DataFrame) -> DataFrame:
    """Label CSV departures and arrivals with the day in their raw event-time string; null for non-standard formats."""
    events = decode_csv_events(messages, {EVENT_TIME: "string", "info_type": "string"})
    label = day_label(F.col(EVENT_TIME)).alias("day_label")
    return events.filter(is_kind(ARRIVAL, DEPARTURE)).select(
        "msg_offset", "info_type", label
    )


def _decode_json(messages: DataFrame, layout: Schema) -> DataFrame:
    """Parse JSON payloads into the fields in ``layout``, treating trailing content as malformed.

    Spark stops parsing after the first value, so the payload is wrapped in an array and followed by a sentinel.
    The sentinel contains a hash of the payload, so a payload that closes the array early cannot forge it.
    """
    wire_schema = {
        to_json_key(column): "string" if dtype == "timestamp" else dtype
        for column, dtype in layout.items()
    }
    payload_hash = F.xxhash64("payload")
    json_array = F.concat(
        F.lit("["),
        _payload_text(),
        F.lit(f',{{"{_SENTINEL_KEY}":'),
        payload_hash,
        F.lit("}]"),
    )
    records = F.from_json(
        json_array,
        f"array<struct<{to_ddl({**wire_schema, _SENTINEL_KEY: 'bigint'})}>>",
        _STRICT_JSON_OPTIONS,
    )
    with_records = messages.select("*", _evaluate_once(records).alias("_all"))
    has_sentinel = F.get("_all", 1)[_SENTINEL_KEY] == payload_hash
    parsed = with_records.select(
        *messages.columns, F.when(has_sentinel, F.get("_all", 0)).alias("_record")
    )
    fields = (
        _json_field(to_json_key(column), dtype).alias(column)
        for column, dtype in layout.items()
    )
    return parsed.select(*messages.columns, *fields)


def _json_field(key: str, dtype: str) -> Column:
    """Extract a typed field from the parsed record. Timestamps are read as strings so both feeds share one parser.

    Spark coerces any JSON value to a string, so the payload is reparsed only when a string may hide a type mismatch.
    """
    value = F.col("_record")[key]
    if dtype == "timestamp":
        return parse_time(value)
    if dtype != "string":
        return value
    may_be_coerced = (
        value.isin("true", "false") | value.startswith("{") | value.startswith("[")
    )
    source_type = F.schema_of_variant(
        F.from_json(_payload_text(), to_ddl({key: "variant"}))[key]
    )
    # Keep the conditions nested. If combined, Spark would share the second parse across fields and run it on every row.
    return F.when(may_be_coerced, F.when(source_type == "STRING", value)).otherwise(
        value
    )


def _payload_text() -> Column:
    return F.col("payload").cast("string")


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so that predicate pushdown does not duplicate it in each downstream filter."""
    return F.explode(F.array(expr))
