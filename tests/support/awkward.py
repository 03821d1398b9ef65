"""Synthetic edge-case tables with nulls, ties, duplicates and skew (one customer has a third of the rows)."""

import random
from datetime import timedelta
from pathlib import Path

from riskmill.schema import LABELLED_TYPES, MODEL_FEATURES, camel_case
from riskmill.sources.tables import TABLE_TYPES
from tests.support.rows import (
    NAN,
    body,
    make_customer,
    make_payment,
    parse_utc,
    write_parquet,
)

_START = parse_utc("2023-12-20T00:00:00")
_TIMESTAMP_FORMATS = (
    "%Y-%m-%dT%H:%M:%SZ",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S.25-05:30",
)
_INVALID_TIMESTAMPS = (
    None,
    "",
    "soon",
    "2024-02-30T00:00:00Z",
    "2024-01-05T24:00:00Z",
    "2024-01-05",
)
_CATEGORIES = ("food", "Food", " food", "café", "café", "\U0001f381", "ｔ", 'a,"b"')
_SPECIAL_CHARS_TEXT = "it's \\n ${env:HOME} `x`"


def _generate_payments(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(400):
        start_time = _START + timedelta(minutes=rng.randrange(150_000))
        start_time_str = start_time.strftime(_TIMESTAMP_FORMATS[i % 3])
        rows.append(
            make_payment(
                rng.choice(
                    ["big", "big", "big", None, "", " big", *[f"c{i % 23}"] * 3]
                ),
                rng.choice(
                    [None, NAN, 0.0, -0.0, 5.0, -5.0, float(rng.randrange(-900, 9000))]
                ),
                rng.choice(_INVALID_TIMESTAMPS) if i % 7 == 0 else start_time_str,
                transaction_id=rng.choice([None, "", *[f"t{i}"] * 6]),
                batch_id=rng.choice([None, f"b{i // 5}"]),
                account_id=None,
                currency_code=rng.choice([None, "XTS"]),
                provider_id=None,
                product_category=rng.choice(
                    [None, "", _SPECIAL_CHARS_TEXT, *_CATEGORIES]
                ),
                channel_id="kiosk" if start_time.month == 3 else ("app", "web")[i % 2],
                txn_value=rng.choice([None, 0, 5, 5, rng.randrange(9000)]),
                pricing_strategy=(10, 9, None)[i % 3],
                fraud_result=rng.choice([None, 0, 0, 0, 1, 2]),
                received_at=start_time + timedelta(hours=rng.choice([0, 24, 25])),
            )
        )
    rows.append(
        make_payment(
            "blank", None, None, transaction_id=None, batch_id=None, txn_value=None
        )
    )
    return rows + rows[:20]


def _generate_export_lines() -> list[tuple]:
    lines_by_file = {
        1: [
            "amount,customer_id,amount,x",
            "1.5,ann,2,x",
            "",
            '"2e3"," bo ""b"", ",',
            "1,2,3,4,5",
        ],
        2: [
            '"txn_value",country_code',
            "+7,9999999999",
            " 7,-1",
            '7,"8"x',
            '7,8"',
            '"",""',
            "3.0",
        ],
        3: [
            "transaction_start_time,amount",
            "2024-01-05 10:00:00,NaN",
            "x,1e999",
            '"open',
            " ",
        ],
        4: ["customer_id"],
        5: ['"broken', "ann", ""],
    }
    rows = [
        (file_id, line_no, line)
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return [*rows, (6, 2, "no header")]


def _generate_labelled_customers(rng: random.Random) -> list[dict]:
    def sample_feature_value(name: str):
        if LABELLED_TYPES[name] == "bigint":
            return rng.choice([None, -1, 1, 1, rng.randrange(90)])
        return rng.choice([None, NAN, 1.0, rng.randrange(-40, 4000) / 4])

    return [
        make_customer(
            f"c{i}",
            rng.choice([0, 0, 0, 1, 2, None]),
            **{name: sample_feature_value(name) for name in MODEL_FEATURES}
            | {
                "fraud_count": None,
                "fraud_rate": 0.25,
                "cluster_no": rng.choice([None, 0, 1, 7]),
            },
        )
        for i in range(83)
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    json_values = (
        '"2"',
        "3.0",
        "2.5",
        "-1",
        "0",
        "null",
        '"NaN"',
        "[1]",
        "true",
        "1e2",
        "40",
        "7",
        None,
    )
    bodies = [None, "", "[]", "{}", body()[:-1], body() + "x", body().replace('"', "'")]
    for _ in range(150):
        fields = rng.sample(MODEL_FEATURES, rng.randrange(3))
        bodies.append(
            body(**{camel_case(name): rng.choice(json_values) for name in fields})
        )
    callers = [None, "", "big", "big", "bo"]
    rows = [
        (i, rng.choice(callers), _START + timedelta(minutes=i // 4 * 9), request_body)
        for i, request_body in enumerate(bodies)
    ]
    return rows + rows[::5]


def _generate_model_terms(rng: random.Random) -> list[tuple]:
    return [
        (
            version,
            name,
            position,
            1.0,
            rng.choice([0.0, 1.0]),
            rng.choice([0.0, 2.0]),
            weight,
        )
        for version in ("LogisticRegression_v1", "LogisticRegression_v2")
        for position, name in enumerate(
            ("intercept", *MODEL_FEATURES[1:], "retired_feature")
        )
        for weight in [rng.uniform(-1, 1)]
    ]


def _generate_holdout_scores(rng: random.Random) -> list[tuple]:
    probabilities = (0.0, 0.29, 0.5, 0.57, 0.1, 0.3, 1.0, 1e-300, None, NAN, 1.5, -0.1)
    labels = (0, 0, 1, 2, None)
    mixed_class_rows = [
        (
            run_id,
            f"c{i}",
            rng.choice(labels),
            rng.choice([*probabilities, rng.random()]),
        )
        for run_id in (1, 2, 99)
        for i in range(120)
    ]
    single_class_rows = [
        (run_id, f"c{i}", 0, 0.1) for run_id in (3, 4) for i in range(3)
    ]
    return mixed_class_rows + mixed_class_rows[:9] + single_class_rows


def write_edge_case_tables(output_dir: Path) -> str:
    """Write all seven edge-case tables to ``output_dir`` as Parquet."""
    rng = random.Random(7)
    tables = {
        "raw_transactions": _generate_payments(rng),
        "export_lines": _generate_export_lines(),
        "labelled_customers": _generate_labelled_customers(rng),
        "score_requests": _generate_requests(rng),
        "model_terms": _generate_model_terms(rng),
        "model_runs": [
            (run_id, (run_id + 1) // 2, f"model {run_id}", _START)
            for run_id in range(1, 6)
        ],
        "holdout_scores": _generate_holdout_scores(rng),
    }
    for name, rows in tables.items():
        write_parquet(output_dir / f"{name}.parquet", TABLE_TYPES[name], rows)
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write a populated ``model_terms`` table and six empty tables to ``output_dir`` as Parquet."""
    for name, schema in TABLE_TYPES.items():
        rows = _generate_model_terms(random.Random(7)) if name == "model_terms" else []
        write_parquet(output_dir / f"{name}.parquet", schema, rows)
    return str(output_dir)
