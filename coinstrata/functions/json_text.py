"""Strict JSON validation and parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark stops parsing after the first JSON value and ignores the rest. To detect trailing text,
# the value is parsed as the first element of a two-element array that ends with this sentinel.
_END_SENTINEL = "coinstrata_end_of_text"

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "s"


def parse_json_as(text: Column, schema: str) -> Column:
    """Parse with ``from_json``, rejecting single quotes and unquoted ``NaN``."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def _parse_with_sentinel(text: Column, sentinel: str, element_type: str) -> Column:
    return parse_json_as(
        F.concat(F.lit("["), text, F.lit(f",{sentinel}]")), f"array<{element_type}>"
    )


def _evaluate_once(value: Column, func) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON value. Null returns false."""
    parsed = _parse_with_sentinel(text, f'"{_END_SENTINEL}"', "string")
    return F.slice(parsed, 2, 2).eqNullSafe(F.array(F.lit(_END_SENTINEL)))


def count_json_objects(text: Column) -> Column:
    """Return the length of a well-formed JSON array of objects, or null for any other text.

    Object fields are validated but not materialized, which is much cheaper than a full parse.
    """

    def count_if_valid(parsed: Column) -> Column:
        elements = F.get(parsed, 0)
        sentinel = F.get(F.get(parsed, 1), 0)[_END_SENTINEL]
        is_complete = (F.size(parsed) == 2) & sentinel.isNotNull()
        return F.when(is_complete & F.forall(elements, F.isnotnull), F.size(elements))

    schema = f"array<struct<{_END_SENTINEL}: string>>"
    return _evaluate_once(
        _parse_with_sentinel(text, f'[{{"{_END_SENTINEL}":""}}]', schema),
        count_if_valid,
    )


def deduplicate_map_keys(map_col: Column) -> Column:
    """Deduplicate the keys of a map parsed from a JSON object, keeping each key's last value."""
    keys = F.map_keys(map_col)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    deduplicated = F.map_from_entries(
        F.filter(F.map_entries(map_col), is_last_occurrence)
    )
    return F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), deduplicated
    ).otherwise(map_col)


def tag_strings(text: Column) -> Column:
    """Prefix every string and key in well-formed JSON with a type tag.

    The first character of a value extracted as text then identifies its type. Variants also
    preserve types, but Spark rejects a variant with duplicate keys at any depth.
    """
    return F.regexp_replace(text, _STRING_PATTERN, f'"{_STRING_TAG}$1"')


def tagged_fields(tagged: Column, *names: str) -> Column:
    """Extract a tagged object's fields as a struct of tagged text, using each key's last value."""
    parsed = parse_json_as(
        tagged, ", ".join(f"`{_STRING_TAG}{name}` string" for name in names)
    )
    return parsed.cast(f"struct<{', '.join(f'`{name}`: string' for name in names)}>")


def json_type(tagged: Column) -> Column:
    """Return the JSON type of a tagged value: string, number, boolean, object, array or null."""
    type_names = {_STRING_TAG: "string", "{": "object", "[": "array", "": "null"}
    type_names |= {"t": "boolean", "f": "boolean"}
    type_by_prefix = F.create_map(
        *(F.lit(part) for pair in type_names.items() for part in pair)
    )
    prefix = F.substring(F.coalesce(tagged, F.lit("")), 1, 1)
    return F.coalesce(F.try_element_at(type_by_prefix, prefix), F.lit("number"))


def json_string(tagged: Column) -> Column:
    """Strip the tag from a tagged key or string. Other types return null."""
    return F.when(
        tagged.startswith(_STRING_TAG), F.substr(tagged, F.lit(len(_STRING_TAG) + 1))
    )


def json_number(tagged: Column) -> Column:
    """Parse a tagged number as a double. Other types return null."""
    return F.when(json_type(tagged) == "number", tagged.try_cast("double"))


def json_integer(tagged: Column) -> Column:
    """Parse a tagged number with no fraction or exponent as a bigint. Other values return null."""
    return F.when(tagged.rlike(r"\A-?\d+\z"), tagged.try_cast("bigint"))
