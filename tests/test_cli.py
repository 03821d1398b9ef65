import inspect
import logging

import pandas as pd
import pytest

from riskmill import cli
from riskmill.jobs.incremental import FeatureTable
from riskmill.schema import (
    BEHAVIOUR_FEATURES,
    TRANSACTION_TYPES,
    MissingColumnsError,
    camel_case,
)
from riskmill.streaming.transactions import RfmStream
from tests.support.rows import make_payment, write_parquet


def test_features_command_reads_csv_with_camel_case_headers(spark, tmp_path, caplog):
    payments = pd.DataFrame(
        [make_payment("ann", 4.0), make_payment("ann", 6.0), make_payment("bo")]
    )
    export_pdf = payments.rename(columns={"txn_value": "value"}).rename(
        columns=camel_case
    )
    export_pdf.to_csv(tmp_path / "in.csv", index=False)
    with caplog.at_level(logging.INFO, "riskmill"):
        cli.main(["features", f"{tmp_path}/in.csv", f"{tmp_path}/out"], spark)

    output_pdf = pd.concat(
        map(pd.read_csv, (tmp_path / "out").glob("*.csv"))
    ).set_index("customer_id")
    assert tuple(output_pdf.columns) == BEHAVIOUR_FEATURES
    assert output_pdf["median_amount"].to_dict() == {"ann": 5, "bo": 10}
    assert "Read 3 transactions" in caplog.text and "Wrote 2 customers" in caplog.text

    export_pdf.drop(columns="Amount").to_csv(tmp_path / "in.csv", index=False)
    with pytest.raises(MissingColumnsError, match="amount"):
        cli.main(["features", f"{tmp_path}/in.csv", f"{tmp_path}/out"], spark)


def test_cli_applies_quarantine_and_schema_inference_options(spark, tmp_path):
    input_path = tmp_path / "in.csv"
    # Synthetic export with a truncated last line.
    input_path.write_text(
        pd.DataFrame([make_payment(fee="2.5"), make_payment(fee="n/a")]).to_csv()
        + '2,"cut'
    )
    cli.main(
        [
            "features",
            str(input_path),
            f"{tmp_path}/out",
            "--quarantine",
            f"{tmp_path}/bad",
        ],
        spark,
    )
    assert pd.read_parquet(tmp_path / "bad")["line_text"].tolist() == ['2,"cut']

    options = ["--declared", "txn_value=string", "--missing", "n/a"]
    cli.main(["infer", str(input_path), f"{tmp_path}/report", *options], spark)
    column_types = pd.read_parquet(tmp_path / "report" / "profile").set_index(
        "column_name"
    )["column_type"]
    assert column_types[["fee", "txn_value", "fraud_result"]].tolist() == [
        "double",
        "string",
        "bigint",
    ]


def test_query_command_prints_results(spark, small_dir, capsys):
    cli.main(["query", "fraud_comparison", small_dir], spark)
    assert "Not Fraud" in capsys.readouterr().out


def test_deliver_and_stream_rfm_commands_ingest_transactions(spark, tmp_path):
    input_path = write_parquet(
        tmp_path / "in" / "a.parquet", TRANSACTION_TYPES, [make_payment()] * 2
    )
    table_dir = f"{tmp_path}/table"
    stream_dir = f"{tmp_path}/stream"
    cli.main(
        ["deliver", input_path, table_dir, "2024-01-11", "--input-format", "parquet"],
        spark,
    )
    cli.main(
        ["stream-rfm", f"{tmp_path}/in", stream_dir, "--max-files-per-batch", "1"],
        spark,
    )
    assert FeatureTable(spark, table_dir).read().first().total_transactions == 2
    assert (
        RfmStream(spark, f"{tmp_path}/in", stream_dir).result().first().frequency == 2
    )
