"""Check physical plan properties that affect performance on large tables."""

import re

import pytest

from riskmill.operators.features import customer_features
from riskmill.operators.models import get_logistic_model
from riskmill.operators.scoring import answer_requests
from riskmill.plans import customers, estimates, preparation, profiles, scoring
from riskmill.sources.tables import read_table, read_transaction_table


@pytest.fixture(scope="module")
def session(spark):
    """Return a Spark session configured to print plans without truncation."""
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.debug.maxToStringFields", "10000")
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return verbose_session


def _get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_purchase_filter_is_pushed_down(session, small_dir):
    plan = _get_executed_plan(preparation.purchase_extract(session, small_dir))
    assert "GreaterThan(amount,0.0)" in plan and _count_shuffles(plan) == 0


def test_scan_prunes_unused_columns(session, small_dir):
    plan = _get_executed_plan(profiles.fraud_comparison(session, small_dir))
    assert (
        "struct<transaction_id:string,amount:double,txn_value:bigint,fraud_result:int>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        customers.customer_features,
        customers.customer_rfm_at_snapshot,
        customers.rfm_monthly_backfill,
    ],
)
def test_customer_aggregations_use_one_shuffle(session, small_dir, query):
    assert _count_shuffles(_get_executed_plan(query(session, small_dir))) == 1


def test_broadcast_anti_join_excludes_skewed_customers_from_shuffle(session, small_dir):
    plan = _get_executed_plan(
        customer_features(read_transaction_table(session, small_dir), heavy_rows=100)
    )
    assert re.search(r"BroadcastHashJoin .* LeftAnti", plan)


@pytest.mark.parametrize("query", [scoring.request_features, scoring.score_reasons])
def test_request_body_is_parsed_once(session, small_dir, query):
    assert _get_executed_plan(query(session, small_dir)).count("from_json(") == 1


def test_request_scoring_does_not_shuffle(session, small_dir):
    model = get_logistic_model(
        read_table(session, small_dir, "model_terms"), scoring.IN_SERVICE
    )
    responses_df = answer_requests(
        read_table(session, small_dir, "score_requests"), model
    )
    assert "Exchange" not in _get_executed_plan(responses_df)


@pytest.mark.parametrize(
    "query", [profiles.correlation_matrix, estimates.approx_amount_quantiles]
)
def test_summaries_preserve_scan_parallelism_and_run_in_jvm(session, small_dir, query):
    plan = _get_executed_plan(query(session, small_dir))
    coalesced_operators = re.findall(r"\bCoalesce \d+\n\W+(\w+)", plan)
    assert set(coalesced_operators) <= {"LocalTableScan"} and "Arrow" not in plan
