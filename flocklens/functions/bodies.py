"""Strict parsing of JSON bodies.

``from_json`` ignores trailing text after the first value and coerces a single object to a
one-element array. Wrapping the body in an envelope object that ends with a sentinel field rejects
both cases in one pass. The sentinel's name is random, so a body cannot forge it. An envelope with
extra keys is also rejected, because they can only come from trailing text in the body.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from flocklens.functions.columns import ColumnOrName, as_column, once

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = f"end_{uuid4().hex}"


def _parse_envelope(body: ColumnOrName, *fields: str) -> Column:
    """Wrap the body in an envelope and parse ``fields``; null unless the body is one JSON value."""
    text = F.concat(
        F.lit('{"value":'), as_column(body), F.lit(f',"{_END_SENTINEL}":true}}')
    )
    envelope = F.from_json(
        text, ", ".join([*fields, f"{_END_SENTINEL} boolean"]), _STANDARD_JSON
    )
    has_no_extra_keys = F.size(F.json_object_keys(text)) == 2
    return once(
        envelope,
        lambda parsed: F.when(parsed[_END_SENTINEL] & has_no_extra_keys, parsed),
    )


def parse_json(body: ColumnOrName, schema: str) -> Column:
    """Parse the body as ``schema``; null if it is malformed or its top-level type differs."""
    return _parse_envelope(body, f"value {schema}")["value"]


def parse_mixed_array(body: ColumnOrName, element_schema: str) -> Column:
    """Parse a mixed-type JSON array; non-object elements get null fields."""
    return F.transform(
        parse_json(body, "array<string>"), lambda x: F.from_json(x, element_schema)
    )


def is_well_formed(body: ColumnOrName) -> Column:
    """Check whether the body is exactly one JSON value; false for null."""
    return _parse_envelope(body).isNotNull()


def has_field(body: ColumnOrName, name: str) -> Column:
    """Check whether a well-formed body has the top-level field ``name``, even if it is null."""
    return F.coalesce(F.array_contains(F.json_object_keys(body), name), F.lit(False))


def unwrap_response(body: ColumnOrName) -> Column:
    """Extract the top-level ``response`` value, falling back to the body itself.

    If ``response`` is the only key, its value is extracted verbatim. Otherwise the JSON parser
    re-serialises it, which preserves the value but may change how it is escaped.
    """
    inner = F.regexp_extract(body, r'(?s)\A\s*\{\s*"response"\s*:\s*(.*)\}\s*\z', 1)
    parsed = parse_json(body, "struct<response: string>")["response"]
    return F.coalesce(F.when(is_well_formed(inner), inner), parsed, as_column(body))
