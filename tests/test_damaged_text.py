"""Fuzz tests comparing the Spark parsers with Python references on corrupted synthetic input."""

import csv
import json
import math
import random
import re
from datetime import datetime, timezone

from riskmill.functions.sql import project
from riskmill.functions.times import parse_timestamp
from riskmill.operators.validation import FIELD_RULES, FieldRule, validate_requests
from riskmill.schema import EXPORT_LINE_TYPES
from riskmill.sources.export_lines import parse_lines
from tests.support.compare import to_sorted_rows
from tests.support.rows import body, create_df


def _generate_corrupted_texts(text: str, tokens: list[str], count: int) -> list[str]:
    """Return distinct variants of ``text`` with one or two random tokens inserted or substituted."""
    rng = random.Random(11)
    variants = set()
    while len(variants) < count:
        variant = text
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(variant) + 1)
            variant = (
                variant[:pos] + rng.choice(tokens) + variant[pos + rng.randint(0, 1) :]
            )
        variants.add(variant)
    return sorted(variants)


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def _parse_strict_json(text: str):
    try:
        return json.loads(text, parse_constant=_reject_json_constant)
    except ValueError:
        return None


def _find_rule_violation(rule: FieldRule, record: dict) -> str | None:
    if rule.key not in record:
        return "missing" if rule.default is None else None
    value = record[rule.key]
    if isinstance(value, str) and value == value.strip():
        value = _parse_strict_json(value)
    if type(value) not in (int, float) or not math.isfinite(value):
        return "type"
    if rule.kind == "bigint" and (value != int(value) or not -(2**63) <= value < 2**63):
        return "type"
    if rule.minimum is not None and value < rule.minimum:
        return "minimum"
    return "maximum" if rule.maximum is not None and value > rule.maximum else None


def test_request_validation_matches_python_reference(spark):
    tokens = [
        *"{}[]\",:\\' \n\t\x00-+.e0é/",
        "",
        "null",
        "NaN",
        "tru",
        "/**/",
        "1e999",
        "-INF",
    ]
    seed_body = body(
        Monetary='"12.5"', AvgValue='{"a": [1, "b"]}', note='[{"c": null}, "d\\n"]'
    )
    texts = _generate_corrupted_texts(seed_body, tokens, 3000)
    for value in ("10.5", '"7"', '{"a": [1]}'):
        texts += [
            body(Recency=text)
            for text in _generate_corrupted_texts(value, tokens, 1000)
        ]

    validated_df = validate_requests(
        create_df(spark, "request_body string", zip(texts))
    )

    for text, violations in validated_df.select("request_body", "violations").collect():
        record, expected = _parse_strict_json(text), [("body", "malformed")]
        if isinstance(record, dict):
            rule_results = (
                (rule.key, _find_rule_violation(rule, record)) for rule in FIELD_RULES
            )
            expected = [result for result in rule_results if result[1]]
        assert list(map(tuple, violations)) == expected, text


def _parse_strict_csv_line(line: str) -> list[str] | None:
    """Return the CSV fields if they round-trip to ``line`` with optional quoting, otherwise None."""
    (fields,) = csv.reader([line])
    field_patterns = (
        re.escape('"' + field.replace('"', '""') + '"')
        + ("" if '"' in field or "," in field else f"|{re.escape(field)}")
        for field in fields
    )
    return (
        fields
        if re.fullmatch(",".join(f"(?:{p})" for p in field_patterns), line)
        else None
    )


def test_csv_line_parsing_matches_python_reference(spark):
    columns = ["customer_id", "batch_id", "product_id", "channel_id"]
    texts = _generate_corrupted_texts(
        'ann,"b,""1""",,"web"', [*'",\\ xé', "", '""', '","'], 2000
    )
    lines = [
        (1, line_no, text)
        for line_no, text in enumerate([",".join(columns), *texts], start=1)
    ]

    parsed_df = parse_lines(create_df(spark, EXPORT_LINE_TYPES, lines)).filter(
        "line_no > 1"
    )

    for line_no, outcome, *actual in parsed_df.select(
        "line_no", "outcome", *columns
    ).collect():
        fields = _parse_strict_csv_line(texts[line_no - 2])
        assert (outcome == "accepted") == (
            fields is not None and len(fields) <= 4
        ), fields
        if outcome == "accepted":
            assert actual == [field or None for field in fields] + [None] * (
                4 - len(fields)
            )


def _parse_strict_timestamp(text: str) -> datetime | None:
    time_pattern = r"([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
    if not re.fullmatch(
        rf"\d{{4}}-\d\d-\d\d[T ]{time_pattern}(Z|[+-]\d\d:[0-5]\d)?", text
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def test_timestamp_parsing_matches_python_reference(spark):
    texts = [
        text
        for seed_text in ("2024-02-29T23:59:50.25-03:30", "1969-12-31 00:00:00Z")
        for text in _generate_corrupted_texts(seed_text, [*"0123469-+:.TZ ", ""], 3000)
    ]
    parsed_df = project(
        create_df(spark, "text string", zip(texts)),
        "text",
        time=parse_timestamp("text"),
    )
    for text, timestamp in to_sorted_rows(parsed_df):
        assert timestamp == _parse_strict_timestamp(text), text
