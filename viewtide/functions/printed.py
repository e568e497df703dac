"""Parsing of payloads that a Python producer wrote as a dict ``repr`` instead of JSON."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    decode,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    unhex,
    when,
)

from viewtide.functions.columns import full_match

_ESCAPE = r"\\(?:[\\'nrt]|x[0-9a-f]{2}|u[0-9a-f]{4}|U00(?:0[1-9a-f]|10)[0-9a-f]{4})"
_SINGLE_QUOTED = rf"'(?:[^'\\\x00-\x1f]++|{_ESCAPE})*+'"
# Python's repr uses double quotes only for strings that contain a single quote.
_DOUBLE_QUOTED = rf'"(?=[^"]*\x27)(?:[^"\\\x00-\x1f]++|{_ESCAPE})*+"'
_SCALAR = rf"(?:{_SINGLE_QUOTED}|{_DOUBLE_QUOTED}|0|-?[1-9][0-9]*+|None)"
_DICT = rf"\{{(?:{_SCALAR}: {_SCALAR}(?:, {_SCALAR}: {_SCALAR})*+)?\}}"


def dict_repr_to_json(text: Column) -> Column:
    """Convert the ``repr`` of a flat dict of strings, integers and ``None`` to JSON. Return null for other input."""

    def convert_scalar(scalar: Column, index: Column) -> Column:
        is_key = index % 2 == 0
        json_scalar = (
            when(
                scalar.rlike("^['\"]"),
                _to_json_string(scalar.substr(lit(2), length(scalar) - 2)),
            )
            .when(is_key, _to_json_string(scalar))
            .otherwise(replace(scalar, lit("None"), lit("null")))
        )
        return concat(
            when(index == 0, "").when(is_key, ",").otherwise(":"), json_scalar
        )

    members = array_join(
        transform(regexp_extract_all(text, lit(_SCALAR), 0), convert_scalar), ""
    )
    return when(full_match(text, _DICT), concat(lit("{"), members, lit("}")))


def _to_json_string(text: Column) -> Column:
    def escape_for_json(token: Column) -> Column:
        hex_digits = substring(token, 3, 8)
        return (
            when(token == '"', r"\"")
            .when(token == r"\'", "'")
            .when(token.startswith(r"\x"), concat(lit(r"\u00"), hex_digits))
            .when(token.startswith(r"\U"), decode(unhex(hex_digits), "UTF-32"))
            .otherwise(token)
        )

    tokens = regexp_extract_all(text, lit(rf'{_ESCAPE}|"|[^"\\]+'), 0)
    return concat(
        lit('"'), array_join(transform(tokens, escape_for_json), ""), lit('"')
    )
