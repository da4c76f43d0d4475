"""Parse and validate the JSON lines sent by the agents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    from_json,
    get,
    length,
    lit,
    max_by,
    md5,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    when,
)

from fleetlens.functions.times import utc_date
from fleetlens.scale.limits import repartition_across_cores
from fleetlens.sources import schemas

# Spark coerces any JSON value into a string field, so fields that must be strings are read as
# variants, which preserve their type. `system` is parsed separately because it is the only field
# where a type mismatch marks the record as corrupt.
_HEADER_SCHEMA = (
    "_id variant, `@timestamp` variant, beat struct<hostname: variant>, "
    "metricset struct<name: variant>, service struct<aim_of_use: variant>"
)
_METRICS_SCHEMA = f"system {schemas.SYSTEM}, _misfit string"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# An ISO-8601 calendar date and time, with Z or an offset. The date and time must both use either
# the extended format (all separators) or the basic format (none).
_ISO_8601 = (
    r"\A(?=\d{4}-\d\d-\d\dT\d\d:\d\d\D|\d{8}T\d{4}[^:])"
    r"(?<year>\d{4})-?(?<month>\d\d)-?(?<day>\d\d)"
    r"T(?<hour>\d\d):?(?<minute>\d\d)(?::?(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?"
    r"(?<zone>Z|[+-]\d\d(?::?\d\d)?)\z"
)
_ISO_8601_REPLACEMENT = (
    "${year}-${month}-${day}T${hour}:${minute}:${second}.${fraction}0${zone}"
)

_DOCUMENT_FIELDS = (
    "index_day",
    "ts",
    "received_at",
    "hostname",
    "metricset",
    "aim_of_use",
    "system",
)


def _is_single_json_object(payload: Column) -> Column:
    """Check that the payload is exactly one JSON object.

    Spark's parsers ignore anything after the first value. To detect trailing content, the payload
    is wrapped in an array with its own digest, which it cannot contain. The digest must then be
    parsed as the second element.
    """
    digest = md5(payload)
    json_array = concat(lit("["), payload, lit(',"'), digest, lit('"]'))
    second_element = get(
        from_json(json_array, "array<string>", _STRICT_JSON_OPTIONS), 1
    )
    return coalesce(payload.rlike(r"\A\s*\{") & (second_element == digest), lit(False))


def _string_or_null(field: str) -> Column:
    """Return a header field if it is a JSON string, otherwise null."""
    value = col(f"header.{field}")
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, returning null if it is invalid or has no time zone."""
    normalized = regexp_replace(text, _ISO_8601, _ISO_8601_REPLACEMENT)
    with_seconds = replace(normalized, lit(":."), lit(":00."))
    return when(text.rlike(_ISO_8601), with_seconds.try_cast("timestamp"))


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse each line into document columns and a rejection `reason`, which is null for valid lines.

    The reason is the first match among not_json_object, no_id, bad_timestamp and bad_value.
    Only rejected lines keep their payload. Stage the result before filtering it more than once.
    """
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_misfit"}
    parsed = repartition_across_cores(lines, "line_id").withColumns(
        {
            "header": from_json("payload", _HEADER_SCHEMA, _STRICT_JSON_OPTIONS),
            "body": from_json("payload", _METRICS_SCHEMA, options),
        }
    )
    documents = parsed.withColumns(
        {
            "doc_id": _string_or_null("_id"),
            "ts": _parse_iso_timestamp(_string_or_null("`@timestamp`")),
            "hostname": _string_or_null("beat.hostname"),
            "metricset": _string_or_null("metricset.name"),
            "aim_of_use": _string_or_null("service.aim_of_use"),
            "system": col("body.system"),
        }
    )
    reason = (
        when(~_is_single_json_object(col("payload")), "not_json_object")
        .when(coalesce("doc_id", lit("")) == "", "no_id")
        .when(col("ts").isNull(), "bad_timestamp")
        .when(col("body._misfit").isNotNull(), "bad_value")
    )
    validated = documents.withColumns({"reason": reason, "index_day": utc_date("ts")})
    payload = when(length("reason") > 0, col("payload")).alias("payload")
    return validated.select("line_id", "reason", payload, "doc_id", *_DOCUMENT_FIELDS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw payload and rejection reason."""
    rejected = parsed.filter(col("reason").isNotNull())
    return rejected.select("line_id", "received_at", "reason", "payload")


def _deduplicate_by_id(parsed: DataFrame, precedence: Column) -> DataFrame:
    selected_document = max_by(struct(*_DOCUMENT_FIELDS, "line_id"), precedence).alias(
        "winner"
    )
    valid = parsed.filter(col("reason").isNull())
    return valid.groupBy("doc_id").agg(selected_document).select("doc_id", "winner.*")


def keep_latest_documents(parsed: DataFrame) -> DataFrame:
    """Deduplicate valid documents by id, keeping the one with the highest `line_id`."""
    return _deduplicate_by_id(parsed, col("line_id"))


def keep_earliest_documents(parsed: DataFrame) -> DataFrame:
    """Deduplicate valid documents by id, keeping the one with the lowest `line_id`."""
    return _deduplicate_by_id(parsed, bitwise_not("line_id"))
