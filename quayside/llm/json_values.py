"""Strict parsing, canonical serialization and schema validation of individual JSON values."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping

JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps each JSON Schema bound to the type it applies to and the comparison the value or its length must pass.
BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
OBJECT_KEYWORDS = {"required", "properties", "additionalProperties"}
VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "items",
    "anyOf",
    *OBJECT_KEYWORDS,
    *BOUND_KEYWORDS,
}
ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def _parse_number(text: str) -> int | float:
    if not math.isfinite(value := float(text)):
        raise ValueError(f"{text} is not a JSON number")
    return int(value) if value.is_integer() and abs(value) <= 2**53 else value


def to_canonical_json(value: object) -> str:
    """Serialize a value as canonical JSON: sorted keys, no extra whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def parse_json_object(text: str) -> dict | None:
    """Parse a JSON object, converting whole numbers to integers. Return None for any other input."""
    if not text.lstrip().startswith("{"):
        return None
    try:
        value = json.loads(
            text, parse_float=_parse_number, parse_constant=_parse_number
        )
        # Reject escape sequences that produce unpaired surrogates, which cannot be encoded as UTF-8.
        to_canonical_json([value]).encode()
    except (ValueError, RecursionError):
        return None
    return value


def check_schema(schema: Mapping | bool) -> None:
    """Raise ValueError if the schema uses a keyword that :func:`find_violations` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - VALIDATION_KEYWORDS - ANNOTATION_KEYWORDS:
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    element_schemas = (
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    )
    for subschema in (
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
        *element_schemas,
    ):
        check_schema(subschema)


def find_violations(
    value: object, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield each schema violation as ``path: keyword``. Array indices and undeclared properties appear as ``*``."""
    if isinstance(schema, bool):
        if not schema:
            yield f"{path}: not allowed"
        return
    types = schema.get("type", JSON_TYPES)
    if not any(
        type(value) in JSON_TYPES[json_type]
        for json_type in ([types] if isinstance(types, str) else types)
    ):
        yield f"{path}: type"
    for keyword, allowed in (
        ("enum", schema.get("enum")),
        ("const", [schema.get("const")]),
    ):
        matches = (
            value == option and isinstance(value, bool) == isinstance(option, bool)
            for option in allowed or ()
        )
        if keyword in schema and not any(matches):
            yield f"{path}: {keyword}"
    for keyword in schema.keys() & BOUND_KEYWORDS.keys():
        json_type, compare = BOUND_KEYWORDS[keyword]
        if type(value) in JSON_TYPES[json_type] and not compare(
            value if json_type == "number" else len(value), schema[keyword]
        ):
            yield f"{path}: {keyword}"
    if "anyOf" in schema and all(
        any(find_violations(value, subschema)) for subschema in schema["anyOf"]
    ):
        yield f"{path}: anyOf"
    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        yield f"{path}: pattern"
    if isinstance(value, list):
        for item in value:
            yield from find_violations(item, schema.get("items", True), f"{path}[*]")
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        yield from (
            f"{path}.{name}: required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name, item in value.items():
            yield from find_violations(
                item,
                properties.get(name, additional),
                f"{path}.{name if name in properties else '*'}",
            )
