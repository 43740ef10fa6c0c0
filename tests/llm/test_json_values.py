"""Test JSON parsing, canonicalization and schema validation."""

import json

import pytest
from pyspark.sql import functions as F

from marketloom.llm.json_values import canonical, parse, schema_violations

SCHEMA = {
    "type": "object",
    "description": "Uses every keyword",
    "required": ["name"],
    "additionalProperties": False,
    "properties": {
        "name": {
            "type": "string",
            "minLength": 2,
            "maxLength": 3,
            "pattern": "^[a-zé]+$",
        },
        "size": {"type": "integer", "minimum": 1, "maximum": 9},
        "rate": {
            "type": ["number", "null"],
            "exclusiveMinimum": 0,
            "exclusiveMaximum": 1,
        },
        "tags": {
            "type": "array",
            "minItems": 1,
            "maxItems": 2,
            "items": {"enum": ["a", 1, [2]]},
        },
        "odd.key": {"anyOf": [{"type": "boolean"}, {"const": {"b": 1, "a": 2}}]},
        "more": {"required": ["x"], "additionalProperties": {"type": "number"}},
    },
}
VIOLATIONS = {
    '{"name": "éé", "size": 9.0, "rate": null, "tags": [1.0, [2]], "odd.key": true}': [],
    '{"name": "abc", "rate": 5e-1, "odd.key": {"a": 2, "b": 1}, "more": "not an object"}': [],
    "[]": ["$: type"],
    "null": ["$: type"],
    '{"Name": null}': ["$.name: required", "$.*: not allowed"],
    '{"name": null, "size": "3"}': ["$.name: type", "$.size: type"],
    '{"name": "A", "size": 0}': [
        "$.name: minLength",
        "$.name: pattern",
        "$.size: minimum",
    ],
    '{"name": "abcd", "size": 9.5}': [
        "$.name: maxLength",
        "$.size: type",
        "$.size: maximum",
    ],
    '{"name": "ab", "rate": 0, "tags": []}': [
        "$.rate: exclusiveMinimum",
        "$.tags: minItems",
    ],
    '{"name": "ab", "rate": 1, "odd.key": 1}': [
        "$.rate: exclusiveMaximum",
        "$.odd.key: anyOf",
    ],
    '{"name": "ab", "tags": ["1", null, "a"]}': ["$.tags: maxItems", "$.tags[]: enum"],
    '{"name": "ab", "more": {"y": "1"}}': ["$.more.x: required", "$.more.*: type"],
}


def evaluate(spark, transform, texts) -> list:
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    return [value for (value,) in df.select(transform(parse(F.col("text")))).collect()]


def test_reports_violations_for_each_schema_keyword(spark):
    actual = evaluate(spark, lambda value: schema_violations(value, SCHEMA), VIOLATIONS)
    assert dict(zip(VIOLATIONS, actual, strict=True)) == VIOLATIONS


def test_rejects_unsupported_schema_keyword(spark):
    with pytest.raises(ValueError, match="oneOf"):
        schema_violations(F.parse_json(F.lit("1")), {"items": {"oneOf": []}})


def test_canonical_normalizes_whitespace_key_order_escapes_and_numbers(spark):
    value = {"b": [100, 0.5, None, {"z": True, "y": {}}], "a": 'é 1.0 "\\\n😀', "": -3}
    texts = [json.dumps(value), json.dumps(value, indent=3).replace("100", "1e2")]
    texts.append(json.dumps(value).replace("0.5", "0.500").replace("100", "100.0"))
    expected = json.dumps(
        value, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert evaluate(spark, canonical, texts) == [expected] * 3


def test_malformed_json_returns_null(spark):
    texts = [
        None,
        "",
        "{",
        "{} x",
        "{}, {}",
        "{'a': 1}",
        '{"a": 1, "a": 2}',
        "NaN",
        "[" * 5000,
    ]
    assert evaluate(spark, canonical, texts) == [None] * len(texts)
