"""Strict parsing and serialization of JSON payloads using Spark's built-in JSON functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from viewtide.functions.columns import ColumnOrName, full_match

_SENTINEL_FIELD = "_seal"
_CORRUPT_RECORD_FIELD = "_corrupt"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
}

# Captures the text since the previous match (consuming quoted strings whole), then a number in a value position.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)


def with_json_body(messages_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``payload`` into a ``body`` struct, which is null unless the payload is exactly one valid JSON object.

    String fields in ``schema`` are returned as strings, with numbers in their original format. Other fields are
    structs of ``text`` and ``is_number``; read them with :func:`integer_literal` and :func:`parse_number_literal`.

    ``from_json`` ignores content after the first value, and doesn't report a number's original format or whether
    it was quoted. Both workarounds use a sentinel derived from the payload's own hash, so the payload cannot
    contain it. Numbers are rewritten as strings prefixed with the sentinel. The payload is then parsed in an array
    between two sentinels, which are the first and third elements only if the payload is a single complete value.
    """
    item_schema = StructType(
        [StructField(name, StringType()) for name in (*schema.names, _SENTINEL_FIELD)]
    )
    envelope_schema = StructType(
        [
            StructField("items", ArrayType(item_schema)),
            StructField(_CORRUPT_RECORD_FIELD, StringType()),
        ]
    )
    sentinel = col(_SENTINEL_FIELD)
    sentinel_item = concat(lit(f'{{"{_SENTINEL_FIELD}":"'), sentinel, lit('"}'))
    tagged_payload = regexp_replace(
        "payload", _NEXT_NUMBER_PATTERN, concat(lit('$1"'), sentinel, lit('$2"'))
    )
    envelope_json = concat(
        lit('{"items":['),
        sentinel_item,
        lit(","),
        tagged_payload,
        lit(","),
        sentinel_item,
        lit("]}"),
    )

    def extract_field(field: StructField) -> Column:
        text = get("items", 1)[field.name]
        if field.dataType != StringType():
            return struct(
                replace(text, sentinel).alias("text"),
                text.startswith(sentinel).alias("is_number"),
            )
        untagged_text = regexp_replace(
            text, concat(lit('"?'), sentinel, lit('([^"]*)"?')), "$1"
        )
        return when(text.contains(sentinel), untagged_text).otherwise(text)

    # Wrap from_json in a generator so the payload is parsed once, rather than once per filter that uses a field.
    with_sentinel_df = messages_df.withColumn(
        _SENTINEL_FIELD, concat(F.hex(xxhash64("payload")), lit("#"))
    )
    parsed_df = with_sentinel_df.select(
        "*",
        inline_outer(
            array(from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS))
        ),
    )
    first_sentinel, last_sentinel = (
        get("items", index)[_SENTINEL_FIELD] for index in (0, 2)
    )
    is_object = col(_CORRUPT_RECORD_FIELD).isNull() & get("items", 1).isNotNull()
    is_valid = (
        is_object
        & (size("items") == 3)
        & (first_sentinel == sentinel)
        & (last_sentinel == sentinel)
    )
    body = struct(*(extract_field(field).alias(field.name) for field in schema))
    return parsed_df.withColumn("body", when(is_valid, body)).drop(
        "items", _CORRUPT_RECORD_FIELD, _SENTINEL_FIELD
    )


def is_integer(value: Column) -> Column:
    """Return whether a value is an integer literal of any size. False for ``"12"``, ``12.0`` and ``1e3``."""
    return (value["is_number"] & full_match(value["text"], "-?[0-9]+")).eqNullSafe(True)


def integer_literal(value: Column) -> Column:
    """Parse an integer literal as a long. Return null for other values or on overflow."""
    return when(value["is_number"], value["text"].try_cast("long"))


def parse_number_literal(value: Column) -> Column:
    """Parse a numeric literal as a double. Return null for other values or on overflow."""
    number = value["text"].try_cast("double")
    return when(value["is_number"] & (F.abs(number) < float("inf")), number)


def to_json_payload(fields: Sequence[ColumnOrName]) -> Column:
    """Serialize the given fields as a single-line JSON object, including nulls."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
