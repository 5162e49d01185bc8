"""Parse raw gateway messages and validate them against the event table's constraints.

Fields are read as variants. Unlike typed fields, variants preserve the distinctions that
validation depends on: an omitted field versus an explicit null, and the integer 3 versus the
string "3" or the decimal 3.5.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, VariantType

from linemetrics.functions.reuse import reused
from linemetrics.operators.constraints import with_orphan_flag
from linemetrics.schemas import (
    CYCLE_SECONDS,
    INBOX_SCHEMA,
    INT,
    LONG,
    MACHINE_KEYS,
    MAX_EVENT_NAME_LENGTH,
    TEXT,
    build_schema,
)

_UNIT_COUNT_FIELDS = ["good_units", "defect_units"]
_FIELDS = [
    *MACHINE_KEYS,
    "timestamp",
    "cycle_time_sec",
    *_UNIT_COUNT_FIELDS,
    "status_code",
]
_SENTINEL_FIELD = "end_of_payload"

PAYLOAD_SCHEMA = build_schema(
    **dict.fromkeys([*_FIELDS, _SENTINEL_FIELD], VariantType())
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# ISO 8601 with or without separators: date, hour, minute, second, fraction and UTC offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def _with_parsed_fields(messages: DataFrame) -> DataFrame:
    """Add the struct ``fields``, which is null unless the payload is exactly one JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the
    payload is wrapped in an array and followed by a sentinel that only a clean parse reaches.
    """
    sentinel = F.xxhash64("payload")
    wrapped = F.concat(
        F.lit("["),
        "payload",
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        sentinel.cast("string"),
        F.lit("}]"),
    )
    items = F.col("_items")
    is_well_formed = (
        F.try_variant_get(F.get(items, 1)[_SENTINEL_FIELD], "$", "long") == sentinel
    )
    parsed = messages.withColumn(
        "_items", F.from_json(wrapped, ArrayType(PAYLOAD_SCHEMA), _STRICT_JSON_OPTIONS)
    )
    return parsed.withColumn("fields", F.when(is_well_formed, F.get(items, 0))).drop(
        "_items"
    )


def _field(name: str) -> Column:
    return F.col("fields")[name]


def _is_omitted(name: str) -> Column:
    return _field(name).isNull()


def _has_value(name: str) -> Column:
    return _field(name).isNotNull() & ~F.is_variant_null(_field(name))


def _read(name: str, type_pattern: str, target_type: DataType) -> Column:
    """Cast a field to ``target_type``, returning null on a JSON type mismatch or a failed cast."""
    type_matches = F.schema_of_variant(_field(name)).rlike(f"^(?:{type_pattern})")
    return F.when(
        type_matches, F.try_variant_get(_field(name), "$", target_type.simpleString())
    )


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    normalized = F.regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6.$7 UTC$8"
    )
    castable = F.replace(F.replace(normalized, F.lit(":."), F.lit(":00.")), F.lit("Z"))
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), castable.try_cast("timestamp"))


@reused
def _event_values() -> dict[str, Column]:
    payload_time = _parse_iso_timestamp(_read("timestamp", "STRING", TEXT))
    return {
        **{name: _read(name, "STRING", TEXT) for name in MACHINE_KEYS},
        "event_time": F.when(_is_omitted("timestamp"), F.col("received_at")).otherwise(
            payload_time
        ),
        "cycle_time_sec": _read(
            "cycle_time_sec", "BIGINT|DECIMAL|DOUBLE", CYCLE_SECONDS
        ),
        **{
            name: F.when(_is_omitted(name), 0).otherwise(_read(name, "BIGINT", INT))
            for name in _UNIT_COUNT_FIELDS
        },
        "status_code": _read("status_code", "BIGINT", LONG),
    }


@reused
def _rejection_reason() -> Column:
    violations = {}
    for name in MACHINE_KEYS:
        violations[f"{name}: not_text"] = F.col(name).isNull()
        violations[f"{name}: too_long"] = F.length(name) > MAX_EVENT_NAME_LENGTH
    violations["timestamp: not_a_time"] = F.col("event_time").isNull()
    violations["cycle_time_sec: not_a_number_in_range"] = F.col(
        "cycle_time_sec"
    ).isNull()
    for name in [*_UNIT_COUNT_FIELDS, "status_code"]:
        violations[f"{name}: not_an_integer_in_range"] = (
            _has_value(name) & F.col(name).isNull()
        )
    violations["status_code: unknown_status"] = F.col("is_orphan")
    reasons = F.concat_ws(
        ", ", *(F.when(condition, reason) for reason, condition in violations.items())
    )
    return F.when(F.col("fields").isNull(), "payload: not_a_json_object").when(
        reasons != "", reasons
    )


def parse_messages(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add the parsed event columns and a rejection ``reason``, which is null for valid messages.

    An omitted timestamp defaults to ``received_at`` and an omitted unit count defaults to 0.
    """
    flagged = with_orphan_flag(
        _with_parsed_fields(messages).withColumns(_event_values()), statuses
    )
    return flagged.select(
        *INBOX_SCHEMA.names, *_event_values(), _rejection_reason().alias("reason")
    )
