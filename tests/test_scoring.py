"""Tests for request validation and scoring. All request bodies, including malformed ones, are synthetic."""

import json
import math

import pytest

from riskmill.jobs.scoring import score_customer_book, score_requests
from riskmill.operators import validation
from riskmill.operators.models import (
    LogisticModel,
    Term,
    intercept_term,
    get_logistic_model,
)
from riskmill.operators.scoring import score
from riskmill.operators.stages import ModelNotFoundError
from riskmill.schema import (
    LABELLED_TYPES,
    REQUEST_TYPES,
    TRANSACTION_TYPES,
    MissingColumnsError,
)
from tests.support.compare import assert_rows_equal, collect_by_key, to_sorted_rows
from tests.support.rows import (
    NAN,
    body,
    make_customer,
    create_df,
    make_payment,
    parse_utc,
    write_parquet,
)

MALFORMED_BODY_ERRORS = [("body", "malformed")]
INVALID_INTEGERS = (
    "9007199254740992.5",
    "3.0000000000000000001",
    "1e-400",
    "1e19",
    "1e-9999999999",
)
VALID_INTEGERS = {
    "9007199254740993.0": 9007199254740993,
    "9223372036854775807.0": 2**63 - 1,
    "1200e-2": 12,
    '"0.0125E+4"': 125,
    "-0.0e9999999999": 0,
}

CASES = {
    "valid": (body(), []),
    "optional fields absent": (
        body(StdAmount=None, FraudCount=None, FraudRate=None),
        [],
    ),
    "white space": (" \n" + body().replace(", ", "\n,\t") + "\r\n", []),
    "unknown and nested keys": (
        body(note='"null"', seal="1", caller='{"Recency": -1}'),
        [],
    ),
    "numbers as strings": (body(Recency='"3.0"', Monetary='"1.25e4"'), []),
    "largest whole number": (body(Frequency=str(2**63 - 1)), []),
    "escaped key": (body(Recency=None)[:-1] + ', "\\u0052ecency": 4}', []),
    "repeated key mended": ('{"Recency": "soon", ' + body()[1:], []),
    "repeated key spoilt": (
        body()[:-1] + ', "FraudCount": null}',
        [("FraudCount", "type")],
    ),
    "absent": (body(Recency=None), [("Recency", "missing")]),
    "only nested": (
        body(Recency=None, caller='{"Recency": null}'),
        [("Recency", "missing")],
    ),
    "lower case": (body(Recency=None, recency="1"), [("Recency", "missing")]),
    "null": (
        body(Recency="null", FraudRate="null"),
        [("FraudRate", "type"), ("Recency", "type")],
    ),
    "word": (body(TotalTransactions='"many"'), [("TotalTransactions", "type")]),
    "fraction": (body(Recency="-3.5"), [("Recency", "type")]),
    "beyond 64 bits": (body(Frequency=str(2**63)), [("Frequency", "type")]),
    **{
        f"not whole {text}": (body(Recency=text), [("Recency", "type")])
        for text in INVALID_INTEGERS
    },
    **{f"whole {text}": (body(Recency=text), []) for text in VALID_INTEGERS},
    "below zero": (body(FraudRate="-0.5"), [("FraudRate", "minimum")]),
    "below one": (body(Frequency="0"), [("Frequency", "minimum")]),
    "above": (body(FraudRate="1.5"), [("FraudRate", "maximum")]),
    **{
        f"spelt {text}": (body(Monetary=text), [("Monetary", "type")])
        for text in (
            '" 1"',
            '"+1"',
            '"01"',
            '"1."',
            '"1d"',
            '"NaN"',
            '""',
            "1e999",
            "true",
            "[1]",
        )
    },
    "no body": (None, MALFORMED_BODY_ERRORS),
    "empty": ("", MALFORMED_BODY_ERRORS),
    "JSON null": ("null", MALFORMED_BODY_ERRORS),
    "number": ("7", MALFORMED_BODY_ERRORS),
    "list": (f"[{body()}]", MALFORMED_BODY_ERRORS),
    "cut off": (body()[:-1], MALFORMED_BODY_ERRORS),
    "single quotes": (body().replace('"', "'"), MALFORMED_BODY_ERRORS),
    "trailing comma": (body()[:-1] + ",}", MALFORMED_BODY_ERRORS),
    "trailing text": (body() + " x", MALFORMED_BODY_ERRORS),
    "trailing bracket": (body() + "]", MALFORMED_BODY_ERRORS),
    "two objects": (f"{body()},{body()}]", MALFORMED_BODY_ERRORS),
    "bare NaN": (body(note="NaN"), MALFORMED_BODY_ERRORS),
    "leading zero": (body(Recency="01"), MALFORMED_BODY_ERRORS),
    "bad escape": (body(note='"\\q"'), MALFORMED_BODY_ERRORS),
    "line break in a string": (body(note='"a\nb"'), MALFORMED_BODY_ERRORS),
    "broken nested value": (body(Recency='{"a": }'), MALFORMED_BODY_ERRORS),
    "bad escape in a field": (body(Monetary='"\\q"'), MALFORMED_BODY_ERRORS),
}

RECENCY_MODEL = LogisticModel(
    "test_v1", [intercept_term(-5.0), Term("recency", 9.0, 0.0, 0.0, 1.0)]
)


@pytest.fixture(scope="module")
def validated(spark):
    rows = [(name, request_body) for name, (request_body, _) in CASES.items()]
    requests_df = create_df(spark, "name string, request_body string", rows)
    return collect_by_key(validation.validate_requests(requests_df), "name")


@pytest.mark.parametrize("name", CASES)
def test_validation_reports_expected_violations(validated, name):
    assert [tuple(violation) for violation in validated[name].violations] == CASES[
        name
    ][1]


def test_validation_parses_features_and_applies_defaults(validated):
    defaults = validated["optional fields absent"]
    assert (defaults.std_amount, defaults.fraud_count, defaults.fraud_rate) == (0, 0, 0)
    coerced = validated["numbers as strings"]
    assert (coerced.recency, coerced.monetary) == (3, 12_500)
    assert validated["largest whole number"].frequency == 2**63 - 1
    assert validated["escaped key"].recency == 4
    assert {
        text: validated[f"whole {text}"].recency for text in VALID_INTEGERS
    } == VALID_INTEGERS


def test_validate_features_treats_null_as_missing(spark):
    rows = [
        make_customer("ann", 0, std_amount=NAN, fraud_rate=None),
        make_customer("bo", 0, avg_amount=None, unique_batches=0, monetary=math.inf),
    ]
    validated_df = validation.validate_features(
        create_df(spark, LABELLED_TYPES, rows).drop("fraud_count")
    )
    defaults_df = validation.accepted(validated_df).select(
        "std_amount", "fraud_count", "fraud_rate"
    )
    assert_rows_equal(defaults_df, [(0, 0, 0)])
    assert to_sorted_rows(
        validation.explode_violations(validated_df, "customer_id")
    ) == [
        ("bo", "AvgAmount", "missing"),
        ("bo", "Monetary", "type"),
        ("bo", "UniqueBatches", "minimum"),
    ]


def test_risk_threshold_uses_unrounded_probability(spark):
    rows = [(1, 5.0), (2, 4.99999), (3, None), (4, 1e308), (5, -1e308)]
    scored_df = score(create_df(spark, "id int, recency double", rows), RECENCY_MODEL)
    assert_rows_equal(
        scored_df.select("id", "risk_probability", "is_high_risk", "risk_label"),
        [
            (1, 0.5, True, "HIGH RISK"),
            (2, 0.5, False, "LOW RISK"),
            (3, 0.982, True, "HIGH RISK"),
            (4, 1, True, "HIGH RISK"),
            (5, 0, False, "LOW RISK"),
        ],
    )


def test_extreme_terms_with_opposite_signs_do_not_produce_nan(spark):
    terms = [Term("recency", 0.0, 0.0, 1.0, 8.0), Term("monetary", 0.0, 0.0, 1.0, -4.0)]
    extreme_df = create_df(spark, "recency double, monetary double", [(1e308, 1e308)])
    assert (
        LogisticModel("test_v1", terms).transform(extreme_df).first().probability == 1
    )


def test_scoring_error_lists_missing_feature_columns(spark):
    with pytest.raises(MissingColumnsError, match="recency"):
        score(spark.range(1), RECENCY_MODEL)


def test_model_round_trips_through_term_table(spark):
    terms_df = RECENCY_MODEL.term_table(spark)
    assert get_logistic_model(terms_df, "test_v1").terms == RECENCY_MODEL.terms
    with pytest.raises(ModelNotFoundError):
        get_logistic_model(terms_df, "test_v2")


def test_every_request_is_scored_or_rejected(spark, tmp_path):
    requested_at = parse_utc("2024-01-01T09:00:00")
    invalid_body = body(Recency="-1", Monetary=None)
    rows = [
        (1, None, requested_at, body(Recency="5")),
        (2, "bo", requested_at, invalid_body),
    ]
    input_path = write_parquet(
        tmp_path / "requests.parquet", REQUEST_TYPES, [*rows, rows[0]]
    )
    model_path = str(tmp_path / "model")
    output_dir = tmp_path / "out"
    with pytest.raises(ModelNotFoundError):
        score_requests(spark, input_path, model_path, str(output_dir))
    assert not output_dir.exists()

    RECENCY_MODEL.save(model_path)
    score_requests(spark, input_path, model_path, str(output_dir))

    def read_json_records(name: str) -> list[dict]:
        part_files = (output_dir / name).glob("*.json")
        return [
            json.loads(line)
            for path in part_files
            for line in path.read_text().splitlines()
        ]

    expected_response = {
        "request_id": 1,
        "customer_id": None,
        "risk_probability": 0.5,
        "is_high_risk": True,
        "risk_label": "HIGH RISK",
        "model_version": "test_v1",
    }
    assert read_json_records("responses") == [expected_response, expected_response]
    (rejection,) = read_json_records("rejections")
    assert rejection["request_body"] == invalid_body
    assert rejection["violations"] == [
        {"field": "Recency", "rule": "minimum"},
        {"field": "Monetary", "rule": "missing"},
    ]


def test_rejected_customers_are_written_with_violations(spark, tmp_path):
    payments = [make_payment("ann"), make_payment("untimed", time="junk")]
    input_path = write_parquet(
        tmp_path / "payments.parquet", TRANSACTION_TYPES, payments
    )
    RECENCY_MODEL.save(f"{tmp_path}/model")
    score_customer_book(
        spark, input_path, f"{tmp_path}/model", f"{tmp_path}/out", None, "parquet"
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/scores").drop("model_version"),
        [("ann", 0, 0.018, False, "LOW RISK"), ("untimed", 3, None, None, None)],
    )
    (rejection,) = spark.read.parquet(f"{tmp_path}/out/refusals").collect()
    assert [v.field for v in rejection.violations] == [
        "TenureDays",
        "TransactionVelocity",
        "Recency",
    ]
