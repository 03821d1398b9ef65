"""Model scoring and risk decisions for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskmill.functions.numbers import logistic, round_half_even
from riskmill.functions.sql import (
    array_of,
    with_columns,
    with_column_no_inline,
    literal,
    project,
    build_struct,
)
from riskmill.operators.models import LogisticModel, RiskModel
from riskmill.operators.validation import (
    IS_VALID,
    accepted,
    filter_rejected,
    validate_requests,
)
from riskmill.schema import CUSTOMER_ID, validate_required_columns

THRESHOLD = 0.5
HIGH_RISK = "HIGH RISK"
LOW_RISK = "LOW RISK"
MAX_REASONS = 3

DECISION_COLUMNS = ("risk_probability", "is_high_risk", "risk_label", "model_version")

_REQUEST_KEYS = ("request_id", CUSTOMER_ID, "requested_at")


def risk_label(probability: str, threshold: float = THRESHOLD) -> str:
    """Return a SQL expression that maps a probability to its risk label."""
    is_high_risk = f"{probability} >= {literal(float(threshold))}"
    return f"CASE WHEN {is_high_risk} THEN '{HIGH_RISK}' WHEN NOT {is_high_risk} THEN '{LOW_RISK}' END"


def score(df: DataFrame, model: RiskModel, threshold: float = THRESHOLD) -> DataFrame:
    """Add the unrounded ``probability`` and the decision columns.

    A customer is high risk if the unrounded probability is at least ``threshold``. If ``df`` has
    been validated, records with violations get a null probability and decision.
    """
    validate_required_columns(df.columns, model.features, "the table to score")
    scored_df = model.transform(df)
    if "violations" in df.columns:
        scored_df = with_columns(
            scored_df, probability=f"IF({IS_VALID}, probability, NULL)"
        )
    return with_columns(
        scored_df,
        risk_probability=round_half_even("probability", 4),
        is_high_risk=f"probability >= {literal(float(threshold))}",
        risk_label=risk_label("probability", threshold),
        model_version=literal(model.version),
    )


def answer_requests(requests_df: DataFrame, model: RiskModel) -> DataFrame:
    """Validate and score requests, returning ``violations`` and the body for invalid ones."""
    scored_df = score(validate_requests(requests_df), model)
    body_expr = f"IF({IS_VALID}, NULL, request_body)"
    return project(
        scored_df,
        *_REQUEST_KEYS,
        *DECISION_COLUMNS,
        "violations",
        request_body=body_expr,
    )


def responses(results_df: DataFrame) -> DataFrame:
    """Return the valid requests and their decisions from the ``answer_requests`` output."""
    return project(accepted(results_df), *_REQUEST_KEYS, *DECISION_COLUMNS)


def rejections(results_df: DataFrame) -> DataFrame:
    """Return the rejected requests and their violations from the ``answer_requests`` output."""
    return project(
        filter_rejected(results_df), *_REQUEST_KEYS, "violations", "request_body"
    )


def get_top_reasons(
    df: DataFrame,
    model: LogisticModel,
    keys: Sequence[str],
    max_reasons: int = MAX_REASONS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the top positive feature contributions for each high-risk record, largest first."""
    terms = [term for term in model.terms if term.feature in model.features]
    scored_df = with_column_no_inline(df, "log_odds", model.log_odds())
    high_risk_df = scored_df.filter(
        f"{logistic('log_odds')} >= {literal(float(threshold))}"
    )
    inputs_df = project(high_risk_df, *keys, inputs=array_of(map(model.value, terms)))

    terms_expr = array_of(
        build_struct(
            feature=literal(term.feature),
            weight=literal(term.weight),
            centre=literal(term.centre),
            spread=literal(term.spread or 1.0),
        )
        for term in terms
    )
    reason_expr = build_struct(
        lowered="-(term.weight * (inputs[i] - term.centre) / term.spread)",
        position="i",
        feature="term.feature",
        value="inputs[i]",
    )
    ranked_expr = f"sort_array(transform({terms_expr}, (term, i) -> {reason_expr}))"
    top_reasons_expr = (
        f"posexplode(slice({ranked_expr}, 1, {max_reasons})) AS (place, reason)"
    )
    return project(
        inputs_df.selectExpr(*keys, top_reasons_expr).filter("reason.lowered < 0"),
        *keys,
        reason_no="place + 1",
        feature="reason.feature",
        feature_value="reason.value",
        contribution="-reason.lowered",
    )
