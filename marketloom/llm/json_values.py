"""Column expressions for JSON parsing, JSON Schema validation and canonical serialisation."""

import json
from collections.abc import Callable, Mapping
from operator import ge, gt, le, lt

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketloom.llm.arrays import let

Schema = Mapping[str, object] | bool

# Regex matching the start of each JSON type's canonical text.
_TYPES = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "boolean": "true|false",
    "null": "null",
    "number": "[-0-9]",
}
# Keywords that describe a value without constraining it.
_ANNOTATIONS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
# Matches a string literal (preserved) or the trailing ".0" of an integer that had an exponent.
_ZERO_FRACTION_PATTERN = r'("(?:[^"\\]++|\\.)*+")|\.0(?![0-9])'


def parse(text: Column) -> Column:
    """Parse text as a variant; return null unless it is one JSON value with no duplicate keys."""
    # The parser stops after the first value. Wrapping it in an array makes trailing text an error.
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))).try_cast(
        "array<variant>"
    )
    return let(lambda values: F.when(F.size(values) == 2, values[0]), wrapped)


def canonical(value: Column) -> Column:
    """Return compact JSON with minimal escapes and no trailing zeros. Variant keys are sorted."""
    return F.regexp_replace(
        F.to_json(value, {"ignoreNullFields": "true"}), _ZERO_FRACTION_PATTERN, "$1"
    )


def schema_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return ``PATH: KEYWORD`` for each schema violation in a variant. A missing value has none.

    Unsupported keywords raise ``ValueError``, so that no rule is silently skipped.
    """
    if isinstance(schema, bool):
        return _violation_unless(F.isnull(value) | F.lit(schema), path, "not allowed")

    def validate(instance: Column) -> Column:
        violations = [
            _keyword_violations(instance, schema, name, path)
            for name in schema
            if name not in _ANNOTATIONS
        ]
        return F.flatten(
            F.array_compact(F.array(*violations).cast("array<array<string>>"))
        )

    return let(validate, value)


def _keyword_violations(
    value: Column, schema: Mapping, keyword: str, path: str
) -> Column:
    """Return the violations of one keyword, or null if it does not apply to the value's type."""
    constraint = schema[keyword]
    if keyword == "properties":
        field_rules = {
            name: (subschema, f"{path}.{name}")
            for name, subschema in constraint.items()
        }
        return _field_violations(
            value, field_rules, lambda field, rule: schema_violations(field, *rule)
        )
    if keyword == "required":
        paths = {name: f"{path}.{name}" for name in constraint}
        return _field_violations(
            value,
            paths,
            lambda field, field_path: _violation_unless(
                field.isNotNull(), field_path, keyword
            ),
        )
    if keyword == "additionalProperties":
        declared_names = list(schema.get("properties", ()))
        extra_values = F.map_values(
            F.map_filter(_fields(value), lambda name, _: ~name.isin(declared_names))
        )
        return _element_violations(extra_values, constraint, f"{path}.*")
    if keyword == "items":
        return _element_violations(_elements(value), constraint, f"{path}[]")
    return _violation_unless(
        _satisfies_keyword(value, keyword, constraint), path, keyword
    )


def _satisfies_keyword(value: Column, keyword: str, constraint) -> Column:
    number = _cast_if_type(value, "number", "double")
    string = _cast_if_type(value, "string", "string")
    bounds = {
        "minimum": (ge, number),
        "maximum": (le, number),
        "exclusiveMinimum": (gt, number),
        "exclusiveMaximum": (lt, number),
        "minLength": (ge, F.length(string)),
        "maxLength": (le, F.length(string)),
        "minItems": (ge, F.array_size(_elements(value))),
        "maxItems": (le, F.array_size(_elements(value))),
    }
    if keyword in bounds:
        compare, actual = bounds[keyword]
        return compare(actual, constraint)
    if keyword == "pattern":
        return string.rlike(constraint)
    if keyword == "type":
        is_integer = _has_type(value, "number") & (number % 1 == 0)
        type_names = [constraint] if isinstance(constraint, str) else constraint
        return _any(
            [
                is_integer if name == "integer" else _has_type(value, name)
                for name in type_names
            ]
        )
    if keyword in ("enum", "const"):
        choices = [
            F.lit(json.dumps(item))
            for item in (constraint if keyword == "enum" else [constraint])
        ]
        return canonical(value).isin(
            [canonical(F.parse_json(choice)) for choice in choices]
        )
    if keyword == "anyOf":
        return _any(
            [
                F.size(schema_violations(value, subschema)) == 0
                for subschema in constraint
            ]
        )
    raise ValueError(f"The schema keyword {keyword!r} is not supported")


def _field_violations(
    value: Column, rules: Mapping, validate: Callable[[Column, object], Column]
) -> Column:
    def validate_fields(fields: Column) -> Column:
        violations = [
            validate(F.try_element_at(fields, F.lit(name)), rule)
            for name, rule in rules.items()
        ]
        return F.when(
            fields.isNotNull(),
            F.flatten(F.array(*violations).cast("array<array<string>>")),
        )

    return let(validate_fields, _fields(value))


def _element_violations(values: Column, schema: Schema, path: str) -> Column:
    return F.array_distinct(
        F.flatten(F.transform(values, lambda x: schema_violations(x, schema, path)))
    )


def _violation_unless(is_valid: Column, path: str, rule: str) -> Column:
    return F.array_compact(F.array(F.when(~is_valid, f"{path}: {rule}")))


def _any(conditions: list[Column]) -> Column:
    return F.array_contains(F.array(*conditions), True)


def _has_type(value: Column, json_type: str) -> Column:
    return F.to_json(value).rlike(f"^(?:{_TYPES[json_type]})")


def _cast_if_type(value: Column, json_type: str, spark_type: str) -> Column:
    return F.when(_has_type(value, json_type), value.try_cast(spark_type))


def _fields(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _elements(value: Column) -> Column:
    return value.try_cast("array<variant>")
