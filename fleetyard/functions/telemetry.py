"""Parsing of broker messages: vehicle readings, alerts and diagnostics.

Payloads are parsed once with ``from_json`` against a schema whose leaves are
all text. Spark's JSON reader turns any scalar into its text for a text field,
so numbers sent as JSON numbers or as numeric strings come out alike and are
then converted with ``try_cast``; nothing here raises on dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TELEMETRY_TOPIC = "vehicles/telemetry"
ALERTS_TOPIC = "vehicles/alerts"
DIAGNOSTICS_TOPIC = "vehicles/diagnostics"

READING_DECIMAL = "decimal(18,8)"

# Required fields of a reading, in the order a reject names the first missing one.
REQUIRED_FIELDS = [
    "VIN", "timestamp", "location.lat", "location.long", "accuracy.Horizontal",
    "heading", "speed", "batteryVoltage", "batterySOC",
]

# Output names of the seven numeric fields, in reading order.
NUMERIC_OUTPUTS = [
    ("latitude", "location.lat"), ("longitude", "location.long"), ("accuracy", "accuracy.Horizontal"),
    ("heading", "heading"), ("speed", "speed"), ("batteryVoltage", "batteryVoltage"),
    ("batterySOC", "batterySOC"),
]

# ISO-8601 date-time with seconds, an optional fraction and a zone (Z or +hh:mm / -hh:mm).
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

_S = T.StringType()
CORRUPT = "_corrupt_record"

READING_SCHEMA = T.StructType([
    T.StructField("VIN", _S),
    T.StructField("timestamp", _S),
    T.StructField("location", T.StructType([T.StructField("lat", _S), T.StructField("long", _S)])),
    T.StructField("accuracy", T.StructType([T.StructField("Horizontal", _S)])),
    T.StructField("heading", _S),
    T.StructField("speed", _S),
    T.StructField("batteryVoltage", _S),
    T.StructField("batterySOC", _S),
    T.StructField(CORRUPT, _S),
])

ALERT_SCHEMA = T.StructType([
    T.StructField("event_id", _S), T.StructField("VIN", _S), T.StructField("type", _S),
    T.StructField("score", _S), T.StructField("timestamp", _S), T.StructField(CORRUPT, _S),
])

DIAGNOSTIC_SCHEMA = T.StructType([
    T.StructField("VIN", _S), T.StructField("timestamp", _S),
    T.StructField("dtc", T.ArrayType(_S)), T.StructField("odometer_km", _S), T.StructField(CORRUPT, _S),
])

_JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}


def parse(payload: Column, schema: T.StructType) -> Column:
    """The payload as a struct of ``schema`` (all NULL where unreadable)."""
    return F.from_json(payload, schema, _JSON_OPTIONS)


def with_parsed(df: DataFrame, payload: str, schema: T.StructType, name: str) -> DataFrame:
    """Add column ``name``: ``payload`` parsed once per row.

    The parse is the argument of a one-element ``explode``. Filters on fields
    of the result then stay above the generator: the optimizer can neither
    inline the parse into every reference of a filter nor push it below an
    earlier repartition, so each payload is parsed exactly once, in parallel.
    """
    return df.select("*", F.explode(F.array(parse(F.col(payload), schema))).alias(name))


def is_object(payload: Column, parsed: Column) -> Column:
    """True when the payload is a JSON object.

    A clean parse proves it. When the reader flagged the record (malformed
    text, a non-object, or a field of the wrong shape inside an object), a
    second look at the outermost value decides; clean rows skip it.
    """
    return (F.when(parsed.isNull(), F.lit(False))
            .when(parsed[CORRUPT].isNull(), F.lit(True))
            .otherwise(F.json_object_keys(payload).isNotNull()))


def is_text(payload: Column, field: str) -> Column:
    """True when the field of the payload's object is a JSON string, not a number that would parse as one."""
    return _json_type(payload, field) == "STRING"


def is_text_list(payload: Column, field: str) -> Column:
    """True when the field of the payload's object is a list of JSON strings."""
    return _json_type(payload, field) == "ARRAY<STRING>"


def _json_type(payload: Column, field: str) -> Column:
    value = F.try_variant_get(F.try_parse_json(payload), f"$.{field}", "variant")
    return F.coalesce(F.schema_of_variant(value), F.lit(""))


def event_time(text: Column) -> Column:
    """An ISO-8601 time with zone as a UTC instant; NULL when not of that form."""
    return F.when(text.rlike(ISO_WITH_ZONE), F.try_to_timestamp(text))


def leaf(parsed: Column, path: str) -> Column:
    c = parsed
    for part in path.split("."):
        c = c[part]
    return c


def field_value(parsed: Column, path: str) -> Column:
    """A required field converted to its type; NULL marks it missing."""
    raw = leaf(parsed, path)
    if path == "VIN":
        return raw
    if path == "timestamp":
        return event_time(raw)
    return raw.try_cast(READING_DECIMAL)
