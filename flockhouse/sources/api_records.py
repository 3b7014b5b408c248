"""Parse the raw JSON responses stored by the sync into typed records.

A response looks like `{"data": [{"type": "Team", "id": "123", "attributes": {...}}]}`.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    get,
    lit,
    posexplode,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from flockhouse.functions import json_values
from flockhouse.functions.logic import any_of
from flockhouse.operators.ranking import RowOrdering, deduplicate_by_key
from flockhouse.operators.tables import with_column_evaluated_once

PERSON = "Person"
TEAM = "Team"
HEADCOUNT = "EventTime"
LIVESTREAM = "Livestream"
FEED_SHIFT = "FeedShift"
FEED_ATTENDANCE = "FeedAttendance"
RECORD_TYPES = (PERSON, TEAM, HEADCOUNT, LIVESTREAM, FEED_SHIFT, FEED_ATTENDANCE)

AttributeParser = Callable[[Column], Column]

# Maps each attribute, across all record types, to its parser.
ATTRIBUTES: Mapping[str, AttributeParser] = {
    "first_name": json_values.as_string,
    "last_name": json_values.as_string,
    "membership": json_values.as_string,
    "status": json_values.as_string,
    "team_name": json_values.as_string,
    "service_type": json_values.as_string,
    "service_id": json_values.as_whole_number,
    "starts_at": json_values.as_utc_time,
    "total_count": json_values.as_whole_number,
    "guest_count": json_values.as_whole_number,
    "viewers": json_values.as_whole_number,
    "person_id": json_values.as_whole_number,
    "position": json_values.as_string,
    "service_date": json_values.as_date,
    "event_id": json_values.as_whole_number,
    "role": json_values.as_string,
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The columns that trace a record back to its response.
LINEAGE_COLUMNS = ("pj_no", "record_index", "pj_datetime", "record_type", "record_id")

# Response numbers are not chronological, and a page may contain two versions of the same record.
LATEST_RECORD_ORDERING = RowOrdering(greatest=("pj_datetime", "pj_no", "record_index"))


def explode_records(
    responses: DataFrame, attributes: Mapping[str, AttributeParser] = ATTRIBUTES
) -> DataFrame:
    """Explode responses into one row per record, with one column per attribute. Duplicates are kept."""
    records = posexplode("records").alias("record_index", "record")
    exploded = _with_records(responses, attributes).select(
        "pj_no", "pj_datetime", records
    )
    return exploded.select(
        "pj_no",
        "record_index",
        "pj_datetime",
        json_values.as_string(col("record.type")).alias("record_type"),
        json_values.parse_digit_string(col("record.id")).alias("record_id"),
        *(
            parser(col(f"record.attributes.{name}")).alias(name)
            for name, parser in attributes.items()
        ),
    )


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Return responses that have no data array, such as error bodies, with a `reject_reason`."""
    reason = when(col("is_json"), "no data array").otherwise("not JSON")
    invalid_responses = _with_records(responses, ATTRIBUTES).filter(
        col("records").isNull()
    )
    return invalid_responses.select(
        "pj_no", "pj_datetime", "pj_json", reason.alias("reject_reason")
    )


def with_record_count(responses: DataFrame) -> DataFrame:
    """Add `record_count`: the length of the response's data array, or null if it has none."""
    return _with_records(responses, ()).select(
        *responses.columns, array_size("records").alias("record_count")
    )


def extract_records_by_type(
    responses: DataFrame, record_types: Sequence[str]
) -> DataFrame:
    """Return the `explode_records` rows of the given types, without parsing responses that cannot match."""
    # Any character of a type name may be encoded as a \u escape in JSON.
    may_contain_type = any_of(
        col("pj_json").contains(text) for text in (*record_types, "\\u")
    )
    return explode_records(responses.filter(may_contain_type)).filter(
        col("record_type").isin(*record_types)
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each type and id, dropping records with a null id."""
    return deduplicate_by_key(
        records.filter(col("record_id").isNotNull()),
        ["record_id", "record_type"],
        LATEST_RECORD_ORDERING,
    )


def _record_schema(attributes: Iterable[str]) -> str:
    """Build the record DDL schema. Values are variants, cast later, so a malformed value only affects its column."""
    fields = ", ".join(f"{name}: variant" for name in attributes)
    return f"struct<type: variant, id: variant, attributes: struct<{fields}>>"


def _with_records(responses: DataFrame, attributes: Iterable[str]) -> DataFrame:
    """Add `is_json` (whether the body is valid JSON) and `records` (its data array, or null if it has none).

    Spark's parsers ignore trailing content after the first JSON value. To detect it, the body is wrapped in an array
    with its own hash appended as a sentinel. The sentinel is the second element only if the body is exactly one value.
    """
    schema = _record_schema(attributes)
    parsed = col("parsed")
    sentinel = xxhash64("pj_json").cast("string")
    wrapped_json = concat(lit("["), "pj_json", lit(","), sentinel, lit("]"))
    # The variant parser rejects objects with duplicate keys, so those bodies use a slower fallback.
    second_element = when(
        parsed.isNull(),
        get(from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS), 1),
    )
    is_json = (
        second_element.otherwise(try_variant_get(parsed, "$[1]", "string")) == sentinel
    )
    records = when(parsed.isNull(), _parse_records_individually(schema))
    records = records.otherwise(
        try_variant_get(parsed, "$[0].data", f"array<{schema}>")
    )
    flagged = with_column_evaluated_once(
        responses, "parsed", try_parse_json(wrapped_json)
    ).withColumn("is_json", is_json)
    return with_column_evaluated_once(flagged, "records", when(col("is_json"), records))


def _parse_records_individually(schema: str) -> Column:
    def parse_record(element: Column, index: Column) -> Column:
        # String elements are returned unquoted, so they could be mistaken for objects.
        paths = (
            format_string(f"$.data[%d].{field}", index)
            for field in ("type", "id", "attributes")
        )
        field_value = coalesce(
            *(call_function("get_json_object", col("pj_json"), path) for path in paths)
        )
        return when(
            field_value.isNotNull(), from_json(element, schema, _STRICT_JSON_OPTIONS)
        )

    return transform(
        from_json("pj_json", "data array<string>", _STRICT_JSON_OPTIONS)["data"],
        parse_record,
    )
