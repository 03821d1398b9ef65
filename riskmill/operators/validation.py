"""Validate feature records from JSON requests or typed tables before scoring.

Validation is a projection, so it supports both batch and streaming and never fails on bad input.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from riskmill.functions.numbers import as_double, is_finite
from riskmill.functions.sql import (
    array_of,
    with_columns,
    with_column_no_inline,
    literal,
    build_struct,
)
from riskmill.schema import camel_case
from riskmill.sources.json_bodies import PARSED_COLUMNS, parse_bodies


class FieldRule(NamedTuple):
    """A feature's type, its bounds and, if it is optional, its default."""

    column: str
    kind: str
    minimum: int | None = None
    maximum: int | None = None
    default: int | None = None

    @property
    def key(self) -> str:
        """The field's name in requests and in violations."""
        return camel_case(self.column)

    @property
    def is_whole(self) -> bool:
        """Whether the field must be a 64-bit integer."""
        return self.kind == "bigint"


# The scoring request schema, in model feature order.
FIELD_RULES = (
    FieldRule("total_transactions", "double", minimum=0),
    FieldRule("unique_batches", "bigint", minimum=1),
    FieldRule("total_amount", "double"),
    FieldRule("avg_amount", "double"),
    FieldRule("std_amount", "double", minimum=0, default=0),
    FieldRule("max_amount", "double"),
    FieldRule("min_amount", "double"),
    FieldRule("median_amount", "double"),
    FieldRule("total_value", "double", minimum=0),
    FieldRule("avg_value", "double", minimum=0),
    FieldRule("max_value", "double", minimum=0),
    FieldRule("unique_products", "bigint", minimum=1),
    FieldRule("unique_categories", "bigint", minimum=1),
    FieldRule("unique_providers", "bigint", minimum=1),
    FieldRule("unique_channels", "bigint", minimum=1),
    FieldRule("fraud_count", "bigint", minimum=0, default=0),
    FieldRule("positive_count", "bigint", minimum=0),
    FieldRule("negative_count", "bigint", minimum=0),
    FieldRule("fraud_rate", "double", minimum=0, maximum=1, default=0),
    FieldRule("positive_amount_ratio", "double", minimum=0, maximum=1),
    FieldRule("tenure_days", "bigint", minimum=0),
    FieldRule("transaction_velocity", "double", minimum=0),
    FieldRule("recency", "bigint", minimum=0),
    FieldRule("frequency", "bigint", minimum=1),
    FieldRule("monetary", "double", minimum=0),
)

IS_VALID = "size(violations) = 0"


def validate_requests(
    requests_df: DataFrame, body_column: str = "request_body"
) -> DataFrame:
    """Parse the JSON ``body_column`` into 25 typed features, apply defaults and add ``violations``.

    A violation holds a ``field`` and the first ``rule`` it fails: 'missing', 'type', 'minimum' or
    'maximum'. A body that is not a strict JSON object gets a single 'malformed' violation. Numeric
    strings are coerced to numbers. Defaults apply to missing keys but not to explicit nulls.
    """
    integer_keys = [rule.key for rule in FIELD_RULES if rule.is_whole]
    parsed_df = parse_bodies(
        requests_df, body_column, [rule.key for rule in FIELD_RULES], integer_keys
    )
    feature_exprs = {
        rule.column: _field_value_expr(rule, i) for i, rule in enumerate(FIELD_RULES)
    }
    violations = _violations_expr(
        "field_texts[i] IS NULL AND NOT array_contains(body_keys, rule.key)"
    )
    malformed = array_of([build_struct(field="'body'", rule="'malformed'")])
    typed_df = apply_defaults(with_columns(parsed_df, **feature_exprs))
    validated_df = with_column_no_inline(
        typed_df, "violations", f"IF(field_texts IS NULL, {malformed}, {violations})"
    )
    return validated_df.drop(*PARSED_COLUMNS)


def validate_features(df: DataFrame) -> DataFrame:
    """Apply defaults and add ``violations`` to a typed table, treating nulls as missing."""
    existing_columns = set(df.columns)
    missing_columns = {
        r.column: f"CAST(NULL AS {r.kind})"
        for r in FIELD_RULES
        if r.column not in existing_columns
    }
    doubles = array_of(as_double(rule.column) for rule in FIELD_RULES)
    integers = array_of(
        _exact_integer_expr(r.column) if r.is_whole else "NULL" for r in FIELD_RULES
    )
    filled_df = apply_defaults(with_columns(df, **missing_columns))
    prepared_df = with_columns(filled_df, field_numbers=doubles, field_wholes=integers)
    validated_df = with_column_no_inline(
        prepared_df, "violations", _violations_expr("field_numbers[i] IS NULL")
    )
    return validated_df.drop("field_numbers", "field_wholes")


def _exact_integer_expr(value_expr: str) -> str:
    cast_expr = f"try_cast(try_cast({value_expr} AS DECIMAL(38)) AS BIGINT)"
    return f"IF({value_expr} % 1 = 0, {cast_expr}, NULL)"


def _field_value_expr(rule: FieldRule, i: int) -> str:
    return f"field_wholes[{i}]" if rule.is_whole else f"field_numbers[{i}]"


def apply_defaults(df: DataFrame) -> DataFrame:
    """Fill each optional feature with its default where it is null, NaN or a missing column."""
    existing_columns = set(df.columns)
    fill_exprs = {}
    for name, data_type, _, _, default in FIELD_RULES:
        if default is not None:
            default_expr = f"CAST({default} AS {data_type})"
            value_or_default = (
                f"IF({name} IS NULL OR isnan({name}), {default_expr}, {name})"
            )
            fill_exprs[name] = (
                value_or_default if name in existing_columns else default_expr
            )
    return with_columns(df, **fill_exprs)


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the records without violations."""
    return validated_df.filter(IS_VALID).drop("violations")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the records with violations."""
    return validated_df.filter(f"NOT {IS_VALID}")


def explode_violations(validated_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per violation: ``passthrough_columns``, then ``field`` and ``rule``."""
    return validated_df.selectExpr(*passthrough_columns, "inline(violations)")


def _violations_expr(is_missing: str) -> str:
    """Build SQL listing violations in ``field_numbers``. ``is_missing`` may use ``rule`` and index ``i``.

    Records with all fields valid take a compiled fast path. The others go through one loop over
    the rules; unrolling it 25 times would generate a method too large for the JVM to compile.
    """
    rules = array_of(
        build_struct(
            key=literal(rule.key),
            is_whole=literal(rule.is_whole),
            is_optional=literal(rule.default is not None),
            minimum=f"double({literal(rule.minimum)})",
            maximum=f"double({literal(rule.maximum)})",
        )
        for rule in FIELD_RULES
    )
    value_expr = "field_numbers[i]"
    failed_rule = f"""CASE
        WHEN {is_missing} THEN IF(rule.is_optional, NULL, 'missing')
        WHEN {value_expr} IS NULL OR NOT {is_finite(value_expr)} OR rule.is_whole AND field_wholes[i] IS NULL
            THEN 'type'
        WHEN {value_expr} < rule.minimum THEN 'minimum'
        WHEN {value_expr} > rule.maximum THEN 'maximum'
    END"""
    rule_results = f"transform({rules}, (rule, i) -> {build_struct(field='rule.key', rule=failed_rule)})"
    valid_flags = array_of(
        _satisfies_rule(rule, _field_value_expr(rule, i))
        for i, rule in enumerate(FIELD_RULES)
    )
    violations = f"filter({rule_results}, verdict -> verdict.rule IS NOT NULL)"
    return f"IF(array_min({valid_flags}), array(), {violations})"


def _satisfies_rule(rule: FieldRule, value_expr: str) -> str:
    conditions = [
        f"{value_expr} IS NOT NULL" if rule.is_whole else is_finite(value_expr)
    ]
    if rule.minimum is not None:
        conditions.append(f"{value_expr} >= {rule.minimum}")
    if rule.maximum is not None:
        conditions.append(f"{value_expr} <= {rule.maximum}")
    return f"({' AND '.join(conditions)}) IS TRUE"
