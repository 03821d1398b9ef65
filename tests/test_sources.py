"""Tests for data sources and storage. All inline CSV data, including malformed lines, is synthetic."""

import gzip
import random
from collections import Counter
from datetime import datetime
from unittest.mock import Mock

import pandas as pd
import pytest

from riskmill.jobs.ingest import ingest_files, ingest_lines
from riskmill.jobs.unknown_exports import profile_export_files
from riskmill.operators.preprocessing import SignedLog
from riskmill.plans.preparation_sql import VALIDATED_LINES
from riskmill.schema import (
    EXPORT_LINE_TYPES,
    LABELLED_TYPES,
    TRANSACTION_TYPES,
    MissingColumnsError,
)
from riskmill.sources import export_lines, files, scratch
from riskmill.sources.csv_files import Csv, read_csv
from riskmill.sources.keyed_table import KeyedTable
from riskmill.sources.tables import (
    read_labelled_dataset,
    read_transactions,
    table_path,
    write_table,
)
from tests.support.compare import (
    assert_rows_equal,
    assert_tables_equal,
    run_duckdb_query,
    to_sorted_rows,
)
from tests.support.rows import NAN, create_df, make_payment, transactions, write_parquet


def test_transactions_round_trip_through_csv(spark, tmp_path):
    edge_cases = [
        " pad ",
        'a,"b"',
        "back\\slash\\",
        "two\nlines",
        "#tag",
        "\U0001f381",
        "x" * 5000,
        "",
    ]
    payments = [
        make_payment(text, 0.1 + 0.2, product_category=text) for text in edge_cases
    ]
    payments += [
        make_payment(None, NAN, None),
        make_payment("NULL", -1e-300, txn_value=2**62 + 1),
    ]
    path = str(tmp_path / "new" / "folder")
    write_table(
        create_df(spark, TRANSACTION_TYPES, [make_payment("earlier output")]), path
    )
    write_table(create_df(spark, TRANSACTION_TYPES, payments), path)
    assert_tables_equal(
        read_transactions(spark, path, Csv(multiline=True)),
        transactions(spark, payments),
    )
    single_line_payments = [
        row for row in payments if "\n" not in row["product_category"]
    ]
    write_table(create_df(spark, TRANSACTION_TYPES, single_line_payments), path)
    assert_tables_equal(
        read_transactions(spark, path), transactions(spark, single_line_payments)
    )


@pytest.fixture
def stray_quote(tmp_path):
    lines = ["is_high_risk,customer_id", *(f"0,c{i}" for i in range(1000))]
    lines[10] = '0,"c9'
    (tmp_path / "stray.csv").write_text("\n".join(lines))
    return str(tmp_path / "stray.csv")


@pytest.mark.parametrize("options", ["csv", Csv(multiline=True)])
def test_unclosed_quote_raises_with_file_name(spark, stray_quote, options):
    with pytest.raises(Exception, match="stray.csv has .*quot"):
        read_labelled_dataset(spark, stray_quote, options)


def test_two_unclosed_quotes_raise_instead_of_merging_lines(spark, tmp_path):
    (tmp_path / "two.csv").write_text('is_high_risk,customer_id\n0,"ann\n0,bo\n0,"cy\n')
    with pytest.raises(Exception, match="two.csv"):
        read_labelled_dataset(spark, str(tmp_path), Csv(multiline=True))


def test_csv_is_split_and_only_malformed_line_is_quarantined(
    spark, stray_quote, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    assert read_csv(session, stray_quote, LABELLED_TYPES).rdd.getNumPartitions() > 2
    valid_df = read_labelled_dataset(
        session, stray_quote, Csv(quarantine=f"{tmp_path}/bad")
    )
    (bad_record,) = spark.read.parquet(f"{tmp_path}/bad").collect()
    assert (
        valid_df.count() == 999
        and bad_record.file.endswith("stray.csv")
        and bad_record.line_text == '0,"c9'
    )


def test_every_export_line_is_accepted_or_quarantined(spark, data_dir, tmp_path):
    (tmp_path / "in").mkdir()
    lines = pd.read_parquet(table_path(data_dir, "export_lines")).sort_values("line_no")
    for file_id, file_lines in lines.groupby("file_id")["line_text"]:
        (tmp_path / "in" / f"{file_id}.csv").write_text("\n".join(file_lines))
    accepted_df = read_transactions(
        spark, f"{tmp_path}/in", Csv(quarantine=f"{tmp_path}/bad")
    )
    outcomes = run_duckdb_query(f"SELECT outcome FROM {VALIDATED_LINES}", data_dir)[
        0
    ].to_pylist()
    assert accepted_df.count() == outcomes.count("accepted")
    assert spark.read.parquet(f"{tmp_path}/bad").count() == outcomes.count(
        "quarantined"
    )


def test_extra_column_types_apply_to_compressed_csv(spark, tmp_path):
    csv_text = "\ufeffcustomer_id,fee,till.no,fee\nann,1.5,7,9\n\nbo\n"
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    df = read_csv(
        spark, str(tmp_path), TRANSACTION_TYPES, options=Csv(types={"fee": "double"})
    )
    assert to_sorted_rows(df) == [("ann", 1.5, "7"), ("bo", None, None)]


def test_schema_is_inferred_from_all_values_in_all_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        'n,N,fraud_result,\n1,1,0,x\n+2,2,1,x\n?,3,1\n"open\n'
    )
    (tmp_path / "in" / "b.csv").write_text(
        f"N,big,a.`b`,fixed,blank\n 4,{2**63},1e1,many,\n"
    )
    io_dirs = f"{tmp_path}/in", f"{tmp_path}/out"
    profile_df = profile_export_files(spark, *io_dirs, {"fixed": "bigint"}, ["?"])
    assert to_sorted_rows(profile_df.drop("minimum", "maximum")) == [
        ("N", "string", 4, 0, None, None),
        ("a.`b`", "double", 1, 3, 10, None),
        ("big", "double", 1, 3, 2.0**63, None),
        ("blank", "double", 0, 4, None, None),
        ("fixed", "bigint", 0, 4, None, None),
        ("fraud_result", "bigint", 3, 1, 2 / 3, 1),
        ("n", "bigint", 2, 2, 1.5, 1),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/correlations").count() == 36
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").first().line_no == 5


def test_columns_are_mapped_by_each_files_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "customer_id,amount,txn_value\nann,1.5,3.0\nbo,tbc,2.5\n"
    )
    (tmp_path / "b [1] 50%.csv").write_text(
        "Value,till,Amount,CustomerId\r\n7,t1,-2,cy\r\n"
    )
    (tmp_path / "c.csv").write_text("customer_id,amount,txn_value\n")
    (tmp_path / "d.csv").write_text("")
    df = read_csv(spark, str(tmp_path), TRANSACTION_TYPES, ["customer_id", "amount"])
    assert df.columns == ["customer_id", "amount", "txn_value", "till"]
    assert_rows_equal(
        df, [("ann", 1.5, 3, None), ("bo", None, None, None), ("cy", -2, 7, "t1")]
    )


def test_parquet_columns_are_renamed_and_cast_to_declared_schema(spark, tmp_path):
    source_schema = {
        "CustomerId": "bigint",
        "Recency": "double",
        "is_high_risk": "bigint",
    }
    path = write_parquet(
        tmp_path / "dataset.parquet", source_schema, [(7, 3.0, 1), (8, NAN, 0)]
    )
    df = read_labelled_dataset(spark, path, "parquet")
    assert dict(df.dtypes).items() <= LABELLED_TYPES.items()
    assert_rows_equal(df, [("7", 3, 1), ("8", None, 0)])


def test_missing_required_column_raises_with_file_name(spark, tmp_path):
    (tmp_path / "good.csv").write_text("customer_id,is_high_risk\nann,1\n")
    (tmp_path / "unlabelled.csv").write_text("customer_id,recency\nbo,3\n")
    with pytest.raises(MissingColumnsError, match="unlabelled.csv.*is_high_risk"):
        read_labelled_dataset(spark, str(tmp_path))


def test_output_path_cannot_overwrite_input(spark, tmp_path):
    with pytest.raises(ValueError, match="would replace the input"):
        files.validate_no_input_overwrite(
            spark, f"{tmp_path}/data/raw.csv", f"file:{tmp_path}/data/"
        )
    files.validate_no_input_overwrite(spark, f"{tmp_path}/data-raw", f"{tmp_path}/data")


def test_writers_only_overwrite_previous_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="not earlier output"):
            write_table(spark.range(1), str(path))
        with pytest.raises(FileExistsError, match="not earlier output"):
            SignedLog().write().overwrite().save(str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize(
    "broadcast_bytes", [scratch.BROADCAST_BYTES, 0], ids=["few", "many files"]
)
def test_unparseable_lines_are_quarantined(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", broadcast_bytes)
    long_name = 'a"' * 20_000
    csv_lines = [
        "amount,customer_id",
        '"12,500.00"," a, ""b"" "',
        "",
        "5",
        '5,"open',
        '5,"closed"late',
        "5,ann,extra",
        '.5e1,"' + long_name.replace('"', '""') + '"',
    ]
    input_rows = [
        (1, line_no, text) for line_no, text in enumerate(csv_lines, start=1)
    ] + [(2, 2, "5,ann")]

    ingested_df = ingest_lines(
        create_df(spark, EXPORT_LINE_TYPES, input_rows), str(tmp_path)
    )

    accepted_df = ingested_df.select("line_no", "customer_id", "amount", "batch_id")
    expected = [
        (2, ' a, "b" ', None, None),
        (4, None, 5, None),
        (8, long_name, 5, None),
    ]
    assert_rows_equal(accepted_df, expected)
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        (1, 5, csv_lines[4], "bad quoting"),
        (1, 6, csv_lines[5], "bad quoting"),
        (1, 7, csv_lines[6], "too many fields"),
        (2, 2, "5,ann", "no header"),
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 2001))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines_df = export_lines.add_file_metadata(session.read.text(str(tmp_path)))
    assert lines_df.select("split_start").distinct().count() > 2
    rows = export_lines.add_line_numbers(lines_df).collect()
    assert len(rows) == 4000 and all(row.line_no == int(row.line_text) for row in rows)


def test_ingested_files_can_be_read_as_transactions(spark, tmp_path):
    csv_text = "transaction_start_time,customer_id\n2024-01-05 10:00:00,ann\n"
    (tmp_path / "in.csv").write_text(csv_text)
    ingest_files(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out")
    df = read_transactions(spark, f"{tmp_path}/out/transactions", "parquet")
    assert_rows_equal(
        df.select("line_no", "transaction_start_time"), [(2, datetime(2024, 1, 5, 10))]
    )


@pytest.mark.parametrize("every", [1, 2])
def test_upsert_keeps_latest_row_per_key_across_replays_and_snapshots(
    spark, tmp_path, every
):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=every)
    changes = [[("a", 0), (None, 0)], [("b", 1)], [("a", 2)], [(None, 3)]]
    for version in (0, 1, 2, 2, 3):
        table.upsert(
            create_df(spark, "key string, value int", changes[version]).coalesce(1),
            version,
        )
    (tmp_path / f"{4:012}-changes").mkdir()
    (tmp_path / f"{4:012}-changes" / "part-0.parquet").write_text("half-written")

    assert table.last_version() == 3
    assert (tmp_path / f"{2:012}-snapshot").exists()
    assert to_sorted_rows(table.read()) == [(None, 3), ("a", 2), ("b", 1)]
    with pytest.raises(ValueError, match="past version 1"):
        table.upsert(create_df(spark, "key string, value int", []), 1)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_above_broadcast_threshold_matches_regular_join(spark, monkeypatch, how):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(scratch, "BUSY_KEYS", 3)
    join_keys = [0] * 40 + [None] * 30 + [-1] * 20 + list(range(12))
    skewed_df = create_df(spark, "id int, key int", enumerate(join_keys))
    lookup_df = create_df(
        spark, "key int, name string", [(key, f"key {key}") for key in range(9)]
    )
    joined_df = scratch.checkpoint_with_stats(lookup_df).looked_up_by(
        skewed_df, ["key"], how
    )
    assert_tables_equal(joined_df, skewed_df.join(lookup_df, "key", how))


def test_step_cleans_up_only_its_own_intermediate_tables(spark):
    input_df = scratch.staged(spark.range(3))
    intermediate_dirs = []

    @scratch.leaves_only_its_result
    def run_step():
        intermediate_df = scratch.staged(input_df.where("id > 0"))
        intermediate_dirs.append(intermediate_df.inputFiles()[0].rpartition("/")[0])
        return scratch.staged(intermediate_df.where("id > 1")).union(
            scratch.staged(intermediate_df.limit(0))
        )

    assert (
        to_sorted_rows(run_step()) == [(2,)]
        and input_df.count() == 3
        and not files.exists(spark, intermediate_dirs[0])
    )


def test_scratch_paths_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_path(
        spark, "anything"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_checkpoint_dir_raises(master):
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master=master, **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(session)
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_multiline_mode_splits_file_without_embedded_newlines(spark, tmp_path):
    lines = ["is_high_risk,customer_id", *(f'0,"c,""{i}"' for i in range(1000))]
    (tmp_path / "a.csv").write_text("\r\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    df = read_csv(session, str(tmp_path), LABELLED_TYPES, options=Csv(multiline=True))
    assert df.rdd.getNumPartitions() > 5
    assert sorted(df.collect()) == sorted((f'c,"{i}', 0) for i in range(1000))


def test_multiline_csv_output_is_read_back_in_multiple_partitions(spark, tmp_path):
    source_df = spark.range(300_000, numPartitions=1).selectExpr(
        r"concat(id, '\n.') AS customer_id"
    )
    write_table(source_df, str(tmp_path))
    loaded_df = read_csv(
        spark, str(tmp_path), LABELLED_TYPES, options=Csv(multiline=True)
    )
    partition_counts_df = (
        loaded_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert sorted(row["count"] for row in partition_counts_df.collect()) == [
        50_000,
        250_000,
    ]


def test_multiline_file_does_not_prevent_splitting_other_files(spark, tmp_path):
    single_line_ids, multiline_ids = [f"#c{i}" for i in range(2000)], [
        "two\nlines",
        "a\n\nb",
    ]
    (tmp_path / "plain [1] 5%+.csv").write_text(
        "\n".join(["customer_id", *single_line_ids])
    )
    (tmp_path / "broken.csv").write_text(
        "\n".join(["customer_id", *map('"{}"'.format, multiline_ids)])
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    df = read_csv(
        session, str(tmp_path), TRANSACTION_TYPES, options=Csv(multiline=True)
    )
    assert df.rdd.getNumPartitions() > 5
    assert sorted(row.customer_id for row in df.collect()) == sorted(
        single_line_ids + multiline_ids
    )


def _read_in_blocks(spark, path, max_partition_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    return read_csv(session, str(path), {}, options=Csv(multiline=True))


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_large_multiline_file_is_split_and_matches_unsplit_read(
    spark, tmp_path, line_end
):
    rng = random.Random(3)
    tokens = ["a", "é", " ", ",", '""', "\\", "\r", line_end, line_end]

    def make_quoted_field() -> str:
        return f'"{"".join(rng.choices(tokens, k=rng.randrange(6)))}"'

    records = [f"{make_quoted_field()},{i},{make_quoted_field()}" for i in range(1500)]
    multi_block_field = f"a,b,c{line_end}" * 1500
    records[700:700] = ["", "a,b,c", " , ,", f'"{multi_block_field}",long,']
    content = line_end.join(["\ufeffa,b,c", *records]).encode()
    (tmp_path / "large [1] 5%+.csv").write_bytes(content)

    split_rows = (
        _read_in_blocks(spark, tmp_path, 4000)
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )

    unsplit_rows = _read_in_blocks(spark, tmp_path, 2**20).collect()
    assert len(split_rows) == 1503
    assert Counter(row[:3] for row in split_rows) == Counter(
        row[:3] for row in unsplit_rows
    )
    assert max(Counter(row[3] for row in split_rows).values()) < 400


def test_quotes_inside_unquoted_fields_do_not_merge_lines(spark, tmp_path):
    plain_items = [f"c{i}" for i in range(1000)]
    (tmp_path / "inches.csv").write_text(
        "\n".join(["item", '5" nail', *plain_items, '7" nail'])
    )
    (tmp_path / "broken.csv").write_text(
        "\n".join(["", "item", *plain_items, '"two\nlines"'])
    )
    actual = [row.item for row in _read_in_blocks(spark, tmp_path, 2000).collect()]
    assert sorted(actual) == sorted(
        [*plain_items, *plain_items, '5" nail', '7" nail', "two\nlines"]
    )


@pytest.mark.parametrize("damage", ['"too\nfew"', '"too\nmany",1,2', '0,"ann\n0,"cy'])
def test_malformed_record_in_large_multiline_file_raises_with_file_name(
    spark, tmp_path, damage
):
    (tmp_path / "large.csv").write_text("\n".join(["a,b", *["0,plain"] * 500, damage]))
    with pytest.raises(Exception, match="large.csv"):
        _read_in_blocks(spark, tmp_path, 2000).collect()
