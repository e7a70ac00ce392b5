"""Parse, validate, filter and serialize JSON alert messages."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frayscan.defaults import ALERT_THRESHOLD, FIGHT
from frayscan.functions.scores import meets_threshold, format_two_decimals
from frayscan.functions.times import MAX_EPOCH_MS, format_iso_time, parse_iso_time

MESSAGE_COLUMNS = (
    "msg_key",
    "msg_value",
    "msg_timestamp",
    "msg_partition",
    "msg_offset",
)
ALERT_FIELDS = ("camera_id", "ts_ms", "label", "confidence")

# Variants preserve each field's JSON type and distinguish an explicit null from a missing field.
_ALERT_JSON_SCHEMA = "camera_id: variant, event_time: variant, label: variant, confidence: variant, _end: string"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DECIMAL_OR_NAN_PATTERN = r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\z"

# Dashboard notification text, formatted with the camera id and the confidence.
_NOTIFICATION_TEMPLATE = "\U0001f6a8  Fight at %s  (%s)"


def parse_alerts(messages: DataFrame) -> DataFrame:
    """Parse the JSON in `msg_value` into `camera_id`, `ts_ms`, `label` and `confidence`, and add an `error` column.

    Missing strings default to '' and missing numbers to 0. The event time may be epoch ms or an ISO 8601 string.
    For an invalid message, `error` is the first of 'bad_json', 'bad_time' and 'bad_confidence' that applies, and
    the four fields are null.
    """
    json, parsed_fields, output_columns = _build_parse_expressions()
    # Generators block predicate pushdown, so downstream filters cannot make Spark parse a message again.
    json_df = messages.withColumn("_json", F.explode(F.array(json)))
    return json_df.select(*messages.columns, F.inline(F.array(parsed_fields))).select(
        *messages.columns, *output_columns
    )


def accepted(alerts: DataFrame) -> DataFrame:
    return alerts.filter(F.col("error").isNull())


def dead_letters(alerts: DataFrame) -> DataFrame:
    """Return the original messages that failed validation, with their `error`."""
    return alerts.filter(F.col("error").isNotNull()).select(*MESSAGE_COLUMNS, "error")


def filter_confident_alerts(
    alerts: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return the alerts shown to the viewer: those that meet the confidence threshold, regardless of label."""
    return alerts.filter(meets_threshold(F.col("confidence"), threshold))


def filter_fight_alerts(
    alerts: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return the alerts that meet the confidence threshold and are labelled exactly 'Fight'."""
    return filter_confident_alerts(alerts, threshold).filter(F.col("label") == FIGHT)


def to_alert_messages(alerts: DataFrame) -> DataFrame:
    """Replace the alert fields with `msg_key` (the camera id) and `msg_value` (JSON, omitting null fields).

    Timestamps after the year 9999 have no ISO representation and are serialized as epoch ms.
    """
    ts_ms = F.col("ts_ms")
    event_time = F.when(ts_ms <= MAX_EPOCH_MS, format_iso_time(ts_ms)).otherwise(
        ts_ms.cast("string")
    )
    payload = F.struct(
        "camera_id", event_time.alias("event_time"), "label", "confidence"
    )
    return alerts.withColumns(
        {"msg_key": F.col("camera_id"), "msg_value": F.to_json(payload)}
    ).drop(*ALERT_FIELDS)


def with_notifications(alerts: DataFrame) -> DataFrame:
    """Add `conf_text` for the alert log and `notice` for the pop-up notification."""
    formatted = alerts.withColumn("conf_text", format_two_decimals(F.col("confidence")))
    return formatted.withColumn(
        "notice",
        F.format_string(
            _NOTIFICATION_TEMPLATE, F.coalesce("camera_id", F.lit("")), "conf_text"
        ),
    )


@cache
def _build_parse_expressions() -> tuple[Column, Column, list[Column]]:
    """Build the column expressions for `parse_alerts`. Cached because this takes hundreds of JVM calls."""
    json = F.col("_json")
    parsed_fields = F.struct(
        json.isNotNull().alias("_is_object"),
        _parse_string(json["camera_id"]).alias("camera_id"),
        _parse_epoch_ms(json["event_time"]).alias("ts_ms"),
        _parse_string(json["label"]).alias("label"),
        _parse_confidence(json["confidence"]).alias("confidence"),
    )
    error = (
        F.when(~F.col("_is_object"), "bad_json")
        .when(
            F.col("ts_ms").isNull() | ~F.col("ts_ms").between(0, MAX_EPOCH_MS),
            "bad_time",
        )
        .when(F.col("confidence").isNull(), "bad_confidence")
    )
    validated_fields = [
        F.when(error.isNull(), F.col(name)).alias(name) for name in ALERT_FIELDS
    ]
    return (
        _parse_json_object(F.col("msg_value")),
        parsed_fields,
        [*validated_fields, error.alias("error")],
    )


def _parse_json_object(text: Column) -> Column:
    """Parse `text` into a struct, or return null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    whose second element is a sentinel holding its checksum. Any trailing content then invalidates the array.
    """
    checksum = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_end":"'), checksum, F.lit('"}]'))
    elements = F.from_json(
        wrapped, f"array<struct<{_ALERT_JSON_SCHEMA}>>", _STRICT_JSON_OPTIONS
    )

    def has_valid_sentinel(parsed: Column) -> Column:
        return (F.array_size(parsed) == 2) & (F.get(parsed, 1)["_end"] == checksum)

    return F.get(F.get(F.filter(F.array(elements), has_valid_sentinel), 0), 0)


def _parse_string(field: Column) -> Column:
    return F.when(field.isNull(), "").otherwise(field.try_cast("string"))


def _parse_epoch_ms(field: Column) -> Column:
    text = field.try_cast("string")
    parsed_text = F.when(text.rlike(r"^\d+\z"), text.try_cast("bigint")).otherwise(
        parse_iso_time(text)
    )
    return _parse_number(field, parsed_text, "bigint")


def _parse_confidence(field: Column) -> Column:
    text = field.try_cast("string")
    return _parse_number(
        field,
        F.when(text.rlike(_DECIMAL_OR_NAN_PATTERN), text.try_cast("double")),
        "double",
    )


def _parse_number(field: Column, parsed_text: Column, data_type: str) -> Column:
    """Return 0 for a missing field, otherwise `parsed_text`, falling back to a cast of a JSON number, then to null.

    Inspecting a field's JSON type is slow, so that check is evaluated last.
    """
    is_number = F.schema_of_variant(field).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(field.isNull(), 0).otherwise(
        F.coalesce(parsed_text, F.when(is_number, field.try_cast(data_type)))
    )
