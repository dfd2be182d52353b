"""Strict JSON parsing that detects malformed input and preserves fields not declared in the schema."""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    lower,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    transform_values,
    when,
    xxhash64,
)

from loadlens.functions.expressions import evaluate_once

# Rescued-data key for text that is not a JSON object.
CORRUPT_RECORD = "_corrupt_record"

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN = rf'{_STRING}|[^"\s\[\]{{}},:]++|\S'
# Captures the text before the next number outside a string, then the number itself unless it is in key position.
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?!\s*+:)'
# The parser reformats these numbers: 1.50 becomes 1.5, 1e999 becomes a string and -0 becomes 0.
_REFORMATTED_NUMBER = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])"
_NESTED_VALUE = r":\s*+[\[{]"
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'


def parse_document(text: Column, schema: str) -> Column:
    """Parse ``text`` with a struct or map ``schema``; return null unless it is exactly one valid JSON object.

    ``from_json`` stops after the first value and returns partial results for malformed input. The text is therefore
    wrapped in an array followed by a sentinel, which is the second element only if there is no truncation or
    trailing content. The sentinel is a hash of the text, so the input cannot spoof it.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(',{"_seal":"'), sentinel, lit('"}]'))
    element_schema = re.sub("^struct<", "struct<_seal: string, ", schema)
    parsed = from_json(wrapped_json, f"array<{element_schema}>", _STANDARD_JSON)
    return evaluate_once(
        parsed,
        lambda arr: when(
            (size(arr) == 2) & (get(arr, 1)["_seal"].try_cast("string") == sentinel),
            arr[0],
        ),
    )


def protect_numbers(text: Column, marker: Column) -> Column:
    """Quote all numbers in ``text``, delimited by ``marker``, if the parser might reformat any of them."""
    quoted = regexp_replace(
        text,
        lit(_NEXT_NUMBER),
        concat(lit('$1"<'), marker, lit("$2<"), marker, lit('>"')),
    )
    return when(text.rlike(_REFORMATTED_NUMBER), quoted).otherwise(text)


def restore_numbers(text: Column, marker: Column) -> Column:
    """Undo :func:`protect_numbers` in any JSON fragment of the document."""
    without_suffixes = replace(text, concat(lit("<"), marker, lit('>"')))
    return replace(without_suffixes, concat(lit('"<'), marker))


def _deduplicate_keys(fields: Column) -> Column:
    """Keep the last entry for each key, since the parser leaves duplicate keys in the map."""
    keys = map_keys(fields)
    last_entries = F.filter(
        map_entries(fields),
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    return when(
        size(array_distinct(keys)) < size(keys), map_from_entries(last_entries)
    ).otherwise(fields)


def object_fields(text: Column) -> Column:
    """Return the top-level fields of a JSON object as ``map<string, string>``, or null for any other input.

    Strings are unescaped and other values are serialized as JSON. Duplicate keys keep their last value.
    """
    return evaluate_once(parse_document(text, "map<string, string>"), _deduplicate_keys)


def members(text: Column) -> Column:
    """Map the top-level keys of a valid JSON object to their raw JSON values, without whitespace between tokens."""

    def make_state(depth: Column, current: Column, parts: Column) -> Column:
        return struct(
            depth.alias("depth"), current.alias("current"), parts.alias("parts")
        )

    def consume_token(state: Column, token: Column) -> Column:
        depth = (
            state["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        is_delimiter = (state["depth"] == 1) & token.isin(":", ",", "}")
        return (
            when(state["depth"] == 0, make_state(depth, lit(""), state["parts"]))
            .when(
                is_delimiter,
                make_state(
                    depth, lit(""), array_append(state["parts"], state["current"])
                ),
            )
            .otherwise(
                make_state(depth, concat(state["current"], token), state["parts"])
            )
        )

    def to_map(state: Column) -> Column:
        # Keys and values alternate. Quoting each value keeps it verbatim while the parser unescapes the keys.
        def format_pair(part: Column, index: Column) -> Column:
            escaped = replace(
                replace(part, lit("\\"), lit("\\\\")), lit('"'), lit('\\"')
            )
            return when(
                index % 2 == 1,
                concat(state["parts"][index - 1], lit(':"'), escaped, lit('"')),
            )

        pairs = array_join(transform(state["parts"], format_pair), ",")
        return evaluate_once(
            from_json(concat(lit("{"), pairs, lit("}")), "map<string, string>"),
            _deduplicate_keys,
        )

    initial_state = make_state(lit(0), lit(""), array().cast("array<string>"))
    return aggregate(
        regexp_extract_all(text, lit(_TOKEN), 0), initial_state, consume_token, to_map
    )


def member_value(raw_value: Column) -> Column:
    """Decode a value from :func:`members`: unescape strings, map JSON null to null and leave others unchanged."""
    unescaped = get(
        from_json(concat(lit("["), raw_value, lit("]")), "array<string>"), 0
    )
    return when(raw_value.startswith('"'), unescaped).when(
        raw_value != "null", raw_value
    )


def to_json_object(raw_fields: Column) -> Column:
    """Serialize a map of raw JSON values, as returned by :func:`members`, to a JSON object."""

    def serialize_entry(entry: Column) -> Column:
        quoted_key = regexp_replace(to_json(array(entry["key"])), r"\A\[|\]\z", "")
        return concat(quoted_key, lit(":"), entry["value"])

    return concat(
        lit("{"),
        array_join(transform(map_entries(raw_fields), serialize_entry), ","),
        lit("}"),
    )


def verbatim_fields(text: Column) -> Column:
    """Parse like :func:`object_fields`, but preserve the original tokens of numbers and nested values.

    The few objects containing a value that the parser might reformat are parsed a second time, token by token.
    """
    verbatim_map = transform_values(
        members(text), lambda _, raw_value: member_value(raw_value)
    )
    needs_reparse = text.rlike(f"{_REFORMATTED_NUMBER}|{_NESTED_VALUE}")
    return evaluate_once(
        object_fields(text),
        lambda fields: when(fields.isNotNull() & needs_reparse, verbatim_map).otherwise(
            fields
        ),
    )


def record_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse like :func:`verbatim_fields`, with a fast path for all-string objects with exactly ``field_names``.

    These objects are well-formed and have no duplicate keys, numbers or nested values, so one parse is lossless.
    """
    fields_pattern = ",".join(
        f" *+{re.escape(json.dumps(name))} *+: *+{_VALID_STRING} *+"
        for name in dict.fromkeys(field_names)
    )
    matches_schema = text.rlike(rf"\A\{{{fields_pattern}\}}[ \r]*+\z")
    return when(matches_schema, from_json(text, "map<string, string>")).otherwise(
        verbatim_fields(text)
    )


def parse_variant_fields(text: Column) -> Column:
    """Parse like :func:`object_fields`, but return variant values to preserve their JSON types."""
    variant_schema = "map<string, variant>"
    # Variant parsing may reject duplicate keys in a nested object. Fall back to string values for those records.
    return coalesce(
        evaluate_once(parse_document(text, variant_schema), _deduplicate_keys),
        object_fields(text).cast(variant_schema),
    )


def json_type(sql_type: Column) -> Column:
    """Map a ``schema_of_variant`` result to its JSON type: string, number, boolean, null, object or array."""
    type_name = lower(substring_index(coalesce(sql_type, lit("VOID")), "<", 1))
    is_json_type = type_name.isin("string", "boolean", "object", "array")
    return (
        when(is_json_type, type_name)
        .when(type_name == "void", "null")
        .otherwise("number")
    )


def json_integer(value: Column) -> Column:
    """Return a variant's value if it is a JSON integer, or null for numeric strings, decimals and other types."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))
