"""Strict parsing of JSON objects that contain arrays of records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
# Group 1 captures an object's key or string value; group 2 the opening quote of any other string.
_JSON_STRING_PATTERN = rf'(:\s*+"{_STRING_TAIL_PATTERN}|"{_STRING_TAIL_PATTERN}(?=\s*+:))|("){_STRING_TAIL_PATTERN}'


def with_record_arrays(
    df: DataFrame, text: Column, array_names: Sequence[str], record_fields: str
) -> DataFrame:
    """Add one column per name in ``array_names``, parsed from the JSON object in ``text``.

    Also adds ``readable``, which is true only if the entire input is one valid JSON object. A
    missing or non-array value yields null. A field of the wrong type is null, and a non-object
    element has all fields null; neither affects other fields or elements.

    Nearly all payloads match the declared schema and are parsed once. The rest fall back to a
    slower path that parses each element separately.
    """
    record_schema = f"struct<{record_fields}>"
    fields = [f"{name}: array<{record_schema}>" for name in array_names]
    parsed = col("_typed")
    content = get(parsed["content"], 1)
    matches_schema = _is_single_object(parsed)
    return (
        df.withColumn("_seal", md5(text))
        .withColumn("_typed", _parse_with_sentinels(text, fields))
        .withColumn(
            "readable", coalesce(matches_schema | _is_json_object(text), lit(False))
        )
        .withColumns(
            {
                name: when(matches_schema, content[name]).when(
                    col("readable"), _parse_array_elements(text, name, record_schema)
                )
                for name in array_names
            }
        )
        .drop("_typed", "_seal")
    )


def _parse_with_sentinels(text: Column, fields: Sequence[str]) -> Column:
    """Parse ``text`` as an array element between two sentinel objects.

    Spark would otherwise ignore trailing garbage. The sentinels hold the input's own hash, which
    the input cannot contain, so it cannot forge them by closing the array or opening another.
    """
    sentinel = concat(lit('{"_seal":"'), "_seal", lit('"}'))
    wrapped = concat(
        lit('{"content":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    element_fields = ", ".join(["_seal: string", *fields])
    return from_json(
        wrapped,
        f"content array<struct<{element_fields}>>, fault string",
        _STRICT_JSON_OPTIONS,
    )


def _is_single_object(parsed: Column) -> Column:
    first, payload, last = (get(parsed["content"], index) for index in range(3))
    sentinels_match = (first["_seal"] == col("_seal")) & (last["_seal"] == col("_seal"))
    return parsed["fault"].isNull() & sentinels_match & payload.isNotNull()


def _is_json_object(text: Column) -> Column:
    return text.rlike(r"\A\s*\{") & exists(
        array(_parse_with_sentinels(text, [])), _is_single_object
    )


def _parse_array_elements(text: Column, name: str, schema: str) -> Column:
    # Blank out string elements first, or a string containing JSON would be parsed as an object.
    sanitised = regexp_replace(text, _JSON_STRING_PATTERN, "$1$2$2")
    elements = from_json(sanitised, f"{name} array<string>", _STRICT_JSON_OPTIONS)[name]
    return transform(
        elements, lambda element: from_json(element, schema, _STRICT_JSON_OPTIONS)
    )
