"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskmill.functions.times import utc_instant
from riskmill.jobs.datasets import build_customer_features, build_labelled_dataset
from riskmill.jobs.end_to_end import STAGES, RiskScoringPipeline
from riskmill.jobs.explaining import build_scorecard, explain_boosted_model
from riskmill.jobs.incremental import FeatureTable
from riskmill.jobs.ingest import ingest_files
from riskmill.jobs.profiling import write_profile_report
from riskmill.jobs.scoring import score_customer_book, score_requests
from riskmill.jobs.training import train_and_select
from riskmill.jobs.unknown_exports import profile_export_files
from riskmill.operators.segmentation import SEED, NUM_SEGMENTS
from riskmill.operators.training import TRAINERS
from riskmill.plans import (
    customers,
    estimates,
    evaluation,
    preparation,
    profiles,
    scoring,
    segments,
    streams,
    training,
)
from riskmill.session import build_session
from riskmill.sources import files
from riskmill.sources.csv_files import Csv
from riskmill.sources.tables import (
    WRITE_OPTIONS,
    InputFormat,
    read_feature_inputs,
    read_labelled_dataset,
    write_table,
)
from riskmill.streaming.base import BATCH_BYTES, StreamJob
from riskmill.streaming.requests import (
    LatestScoreStream,
    ScoringMonitorStream,
    ScoringStream,
)
from riskmill.streaming.transactions import (
    DailyFraudStream,
    ExportIngestStream,
    PreprocessStream,
    RfmStream,
)

_PLAN_MODULES = (
    customers,
    estimates,
    evaluation,
    preparation,
    profiles,
    scoring,
    segments,
    streams,
    training,
)


class Command(NamedTuple):
    """Subcommand definition: the job, its space-separated argument names, and its help text."""

    job: Callable
    arguments: str
    summary: str


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``riskmill.plans`` functions that take ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None,
    output_format: str,
) -> None:
    """Run a named query over a directory of Parquet tables, and show or write the result."""
    if output is None:
        get_named_queries()[name](spark, data_dir).show(truncate=40)
    else:
        files.validate_no_input_overwrite(spark, data_dir, output)
        write_table(get_named_queries()[name](spark, data_dir), output, output_format)


def _run(spark: SparkSession, stage: str | None, **settings) -> None:
    """Rerun ``stage`` if given; otherwise resume the pipeline after the last completed stage."""
    pipeline = RiskScoringPipeline(spark, **settings)
    if stage:
        pipeline.run_stage(stage)
    else:
        pipeline.run()


def _deliver(
    spark: SparkSession,
    input_path: str,
    table_dir: str,
    delivered_on: str,
    input_format: InputFormat,
) -> None:
    """Merge one batch of transactions into the persisted customer feature table."""
    batch_df = read_feature_inputs(spark, input_path, input_format)
    FeatureTable(spark, table_dir).apply(batch_df, utc_instant(delivered_on).date())


def _on_dataset(
    job: Callable[[DataFrame, str], DataFrame],
    spark: SparkSession,
    dataset_path: str,
    output_dir: str,
    dataset_format: InputFormat,
) -> None:
    """Run a job that takes the labelled dataset and an output directory."""
    files.validate_no_input_overwrite(spark, dataset_path, output_dir)
    job(read_labelled_dataset(spark, dataset_path, dataset_format), output_dir)


def _name_and_type(entry: str) -> tuple[str, str]:
    name, data_type = entry.rsplit("=", 1)
    return name, data_type


_COLUMN_TYPES = {"nargs": "+", "type": _name_and_type, "metavar": "NAME=TYPE"}
_TABLE_FORMAT = {"choices": ("csv", "parquet"), "default": "csv"}
_RECORD_FORMAT = {"choices": ("parquet", "json"), "default": "parquet"}

# Each argument is passed to the job as a keyword argument of the same name.
_ARGUMENTS = {
    "input_path": {"help": "file, folder or pattern of transactions"},
    "dataset_path": {"help": "the labelled dataset"},
    "request_path": {"help": "the log of scoring requests"},
    "source_path": {"help": "the folder in which files land"},
    "data_dir": {"help": "the folder that holds the Parquet tables"},
    "output_path": {"help": "the folder to write, replacing what it holds"},
    "output_dir": {"help": "the folder under which the outputs are written"},
    "report_dir": {"help": "the folder under which the report is written"},
    "work_dir": {"help": "the folder for dataset, report, model and scores"},
    "table_dir": {"help": "the folder of the feature table"},
    "model_path": {"help": "the folder of the saved model"},
    "stage_path": {"help": "the folder of a saved preprocessor"},
    "delivered_on": {"help": "the delivery's date, such as 2024-03-01"},
    "name": {
        "choices": sorted(get_named_queries()),
        "metavar": "name",
        "help": "%(choices)s",
    },
    "--input-format": _TABLE_FORMAT,
    "--dataset-format": _TABLE_FORMAT,
    "--request-format": _RECORD_FORMAT,
    "--source-format": _RECORD_FORMAT,
    "--export-format": {
        "choices": ("csv", "parquet"),
        "default": "csv",
        "dest": "source_format",
    },
    "--output-format": {"choices": tuple(WRITE_OPTIONS), "default": "csv"},
    "--output": {"help": "the folder to write, replacing what it holds"},
    "--snapshot": {
        "help": "the date for recency; by default the day after the last transaction"
    },
    "--declared": {**_COLUMN_TYPES, "help": "columns whose type is not to be inferred"},
    "--missing": {
        "nargs": "+",
        "default": (),
        "help": "texts that stand for a missing value",
    },
    "--segments": {"type": int, "default": NUM_SEGMENTS},
    "--seed": {"type": int, "default": SEED},
    "--exclude": {
        "nargs": "+",
        "default": (),
        "help": "columns not to use as features",
    },
    "--trainers": {"nargs": "+", "choices": [trainer.name for trainer in TRAINERS]},
    "--model-version": {
        "help": "take this version from a table of terms at model_path"
    },
    "--stage": {"choices": STAGES, "help": "run only this stage, anew"},
    "--interval": {
        "help": "keep running, such as every '10 seconds'; otherwise catch up and stop"
    },
    "--max-files-per-batch": {
        "type": int,
        "help": "bound batches by files instead of by bytes",
    },
    "--max-bytes-per-batch": {"type": int, "default": BATCH_BYTES},
}

# Every job that reads a table also accepts these options, which apply only to the 'csv' format.
_TABLE_FORMATS = {
    "--input-format": "input_format",
    "--dataset-format": "dataset_format",
}
_CSV_OPTIONS = {
    "--multiline": {
        "action": "store_true",
        "help": "quoted CSV fields may hold line breaks",
    },
    "--quarantine": {
        "help": "list unreadable CSV lines in this folder instead of failing"
    },
    "--column-types": {**_COLUMN_TYPES, "help": "declare further columns"},
}

_STREAM_ARGS = (
    "source_path output_dir --interval --max-files-per-batch --max-bytes-per-batch"
)
_RECORD_STREAM_ARGS = f"{_STREAM_ARGS} --source-format"
_REQUEST_STREAM_ARGS = f"{_RECORD_STREAM_ARGS} model_path --model-version"
_CONVERSION_ARGS = "input_path output_path --input-format --output-format"

COMMANDS = {
    "ingest": Command(
        ingest_files,
        "input_path output_dir",
        "read CSV exports into typed Parquet and quarantine unreadable lines",
    ),
    "profile": Command(
        write_profile_report,
        "input_path report_dir --input-format",
        "write the exploratory report on transactions",
    ),
    "infer": Command(
        profile_export_files,
        "input_path report_dir --declared --missing",
        "infer the types of unknown CSV columns and profile them",
    ),
    "features": Command(
        build_customer_features,
        _CONVERSION_ARGS,
        "write the behavioural features of every customer",
    ),
    "deliver": Command(
        _deliver,
        "input_path table_dir delivered_on --input-format",
        "merge one delivery of transactions into a stored feature table",
    ),
    "label": Command(
        build_labelled_dataset,
        f"{_CONVERSION_ARGS} --snapshot --segments --seed",
        "write the training dataset of features, segments and proxy labels",
    ),
    "train": Command(
        train_and_select,
        "dataset_path report_dir model_path --dataset-format --trainers --exclude",
        "compare the classifiers and save the best",
    ),
    "scorecard": Command(
        partial(_on_dataset, build_scorecard),
        "dataset_path output_dir --dataset-format",
        "fit a weight-of-evidence scorecard",
    ),
    "explain": Command(
        partial(_on_dataset, explain_boosted_model),
        "dataset_path output_dir --dataset-format",
        "fit boosted trees and explain every score by Shapley values",
    ),
    "score-requests": Command(
        score_requests,
        "request_path model_path output_dir --model-version --request-format",
        "answer or reject a log of JSON requests",
    ),
    "score-book": Command(
        score_customer_book,
        "input_path model_path output_dir --model-version --input-format",
        "score every customer straight from transactions",
    ),
    "run": Command(
        _run,
        "input_path work_dir --input-format --trainers --stage",
        "label, train and score, going on from the last finished stage",
    ),
    "query": Command(
        _query,
        "name data_dir --output --output-format",
        "show or write the result of a named query",
    ),
    "stream-ingest": Command(
        ExportIngestStream,
        f"{_STREAM_ARGS} --export-format",
        "load CSV exports as they land",
    ),
    "stream-rfm": Command(
        RfmStream, _RECORD_STREAM_ARGS, "keep every customer's RFM current"
    ),
    "stream-fraud": Command(
        DailyFraudStream, _RECORD_STREAM_ARGS, "track fraud per day and category"
    ),
    "stream-preprocess": Command(
        PreprocessStream,
        f"{_RECORD_STREAM_ARGS} stage_path",
        "apply a saved preprocessor",
    ),
    "stream-scores": Command(
        ScoringStream, _REQUEST_STREAM_ARGS, "answer requests as they arrive"
    ),
    "stream-latest": Command(
        LatestScoreStream, _REQUEST_STREAM_ARGS, "keep each latest decision"
    ),
    "stream-monitor": Command(
        ScoringMonitorStream, _REQUEST_STREAM_ARGS, "count requests per hour"
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "riskmill", description="Customer risk scores from payments."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.summary, description=command.summary
        )
        subparser.set_defaults(job=command.job)
        for argument in command.arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
            if argument in _TABLE_FORMATS:
                for option, option_kwargs in _CSV_OPTIONS.items():
                    subparser.add_argument(
                        option, default=argparse.SUPPRESS, **option_kwargs
                    )
    return parser


def _pop_csv_format(settings: dict) -> Csv:
    """Remove the CSV options from the parsed ``settings`` and return them."""
    column_types = dict(settings.pop("column_types", ()))
    return Csv(
        settings.pop("multiline", False), settings.pop("quarantine", None), column_types
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    settings = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskmill").setLevel(logging.INFO)
    job = settings.pop("job")
    interval = settings.pop("interval", None)
    if trainer_names := settings.pop("trainers", None):
        settings["trainers"] = [
            trainer for trainer in TRAINERS if trainer.name in trainer_names
        ]
    for format_key in settings.keys() & _TABLE_FORMATS.values():
        if (csv_options := _pop_csv_format(settings)) != Csv():
            if settings[format_key] != "csv":
                raise SystemExit("the CSV options apply only to the format csv")
            settings[format_key] = csv_options
    result = job(spark or build_session(), **settings)
    if isinstance(result, StreamJob):
        result.start(interval).awaitTermination()
