"""Test that tasks which write their own files are idempotent when every task is retried."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from riskmill.llm import queries
from riskmill.session import build_session
from tests.support.compare import to_sorted_rows

WRITERS = (
    queries.warc_round_trip,
    queries.token_file_round_trip,
    queries.nearest_neighbours,
    queries.language_model_scores,
)


def _fail_first_attempts(marker_prefix: str):
    """Patch ``mapInArrow`` so each task's first attempt finishes its work, writes a marker file and fails."""
    original_map_in_arrow = DataFrame.mapInArrow

    def patched_map_in_arrow(df, func, schema):
        def run_and_fail_once(batches):
            yield from func(batches)
            if (task_context := TaskContext.get()).attemptNumber() == 0:
                open(f"{marker_prefix}-{task_context.taskAttemptId()}", "w").close()
                raise RuntimeError("a loss made up for the test")

        return original_map_in_arrow(df, run_and_fail_once, schema)

    return patch.object(DataFrame, "mapInArrow", patched_map_in_arrow)


def _results(data_dir: str, folder: str) -> dict[str, tuple[list, list]]:
    spark_conf = {
        "spark.master": "local[3, 2]",
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": f"{folder}/shared",
        "spark.log.level": "OFF",
    }
    results = {}
    with build_session("riskmill-retries", spark_conf) as spark:
        for query in WRITERS:
            baseline_rows = to_sorted_rows(query(spark, data_dir))
            with _fail_first_attempts(f"{folder}/{query.__name__}"):
                results[query.__name__] = baseline_rows, to_sorted_rows(
                    query(spark, data_dir)
                )
    return results


def test_task_retries_do_not_duplicate_or_drop_rows(small_dir, tmp_path):
    # Task retries are configured in the master URL, so this session needs a separate process.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        results = pool.submit(_results, small_dir, str(tmp_path)).result()
    for name, (baseline_rows, retried_rows) in results.items():
        assert any(tmp_path.glob(f"{name}-*")), f"no task of {name} failed"
        assert baseline_rows and retried_rows == baseline_rows, name
