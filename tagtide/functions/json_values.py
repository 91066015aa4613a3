"""Strict JSON parsing into Spark variants.

A typed schema coerces numbers to strings and can't distinguish a missing key from a null value.
Variants preserve both distinctions: a missing field is SQL null, and a JSON null is a variant null.
The ``as_`` functions return null on a JSON type mismatch instead of coercing the value.
"""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Randomized so that input data can't forge the sentinel.
SENTINEL_KEY = f"seal_{uuid4().hex}"
# Group 1 is everything before the next number with a fraction or exponent; group 2 is that number.
NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'
)


def _variant_struct_schema(keys: Iterable[str]) -> str:
    fields = ", ".join(f"{key}: variant" for key in keys)
    return f"struct<{fields}>"


def parse_object(text: Column, keys: Iterable[str]) -> Column:
    """Parse the fields ``keys``; return null unless the text is exactly one valid UTF-8 JSON object.

    Other fields are validated but not materialized. Spark ignores content after the first value, so
    the text is parsed as ``[text, sentinel]``: a sentinel in second position rules out trailing
    content. The sentinel is also the array's key, so the input can't close and reopen the array.
    """
    wrapped = F.concat(
        F.lit(f'{{"{SENTINEL_KEY}": ['), text, F.lit(f', {{"{SENTINEL_KEY}": 1}}]}}')
    )
    schema = f"{SENTINEL_KEY} array<{_variant_struct_schema([*keys, SENTINEL_KEY])}>, fault string"
    parsed = F.from_json(
        F.when(F.is_valid_utf8(text), wrapped), schema, STRICT_JSON_OPTIONS
    )

    def validate_and_unwrap(result: Column) -> Column:
        pair = result[SENTINEL_KEY]
        has_sentinel = (F.size(pair) == 2) & F.get(pair, 1)[SENTINEL_KEY].isNotNull()
        return F.when(result["fault"].isNull() & has_sentinel, pair[0])

    # Bind the parsed value to a lambda argument so that it is evaluated only once.
    return F.transform(F.array(parsed), validate_and_unwrap)[0]


def extract_raw_elements(text: Column, key: str) -> Column:
    """Return the JSON text of each element of the array ``key``, preserving numeric literals.

    Spark would round-trip floats through doubles, so they are parsed as sentinel-prefixed strings.
    A bare string element loses its quotes, and a JSON null element becomes SQL null.
    """
    escaped = F.regexp_replace(text, NEXT_FLOAT_PATTERN, f'$1"{SENTINEL_KEY}$2"')

    def restore_floats(element: Column) -> Column:
        restored = F.regexp_replace(element, f'"?{SENTINEL_KEY}([^"]+)"?', "$1")
        return F.when(element.contains(SENTINEL_KEY), restored).otherwise(element)

    return F.transform(
        F.from_json(escaped, f"{key} array<string>")[key], restore_floats
    )


def _as_type(value: Column, sql_type: str, *variant_types: str) -> Column:
    has_type = F.schema_of_variant(value).isin(*variant_types)
    return F.when(has_type, F.try_variant_get(value, "$", sql_type))


def as_integer(value: Column, sql_type: str = "bigint") -> Column:
    """Extract a JSON integer (no quotes, fraction or exponent) that fits ``sql_type``."""
    return _as_type(value, sql_type, "BIGINT")


def as_string(value: Column) -> Column:
    """Extract a JSON string."""
    return _as_type(value, "string", "STRING")


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean."""
    return _as_type(value, "boolean", "BOOLEAN")


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def as_list(value: Column) -> Column:
    """Extract a JSON array as an array of variants."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_object_list(value: Column, keys: Iterable[str]) -> Column:
    """Extract the fields ``keys`` from each element of a JSON array; non-objects become null."""
    return F.try_variant_get(value, "$", f"array<{_variant_struct_schema(keys)}>")


def as_string_list(value: Column) -> Column:
    """Extract a JSON array that is empty or contains only strings."""
    strings = F.try_variant_get(value, "$", "array<string>")
    variant_type = F.schema_of_variant(value)
    # The array's type doesn't reveal null elements, so check by sorting: nulls sort first.
    return F.when(
        variant_type == "ARRAY<STRING>",
        F.when(F.sort_array(strings)[0].isNotNull(), strings),
    ).when(F.array_size(strings) == 0, strings)


def count_keys(text: Column) -> Column:
    """Count the distinct top-level keys in a JSON object string; return null for other JSON."""
    return F.array_size(F.array_distinct(F.json_object_keys(text)))
