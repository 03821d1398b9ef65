import math
import random
from collections import Counter

import pytest

from riskmill.llm import quality
from riskmill.llm.quality import (
    RiskControl,
    QualityRule,
    calibrate_thresholds,
    evaluate_quality,
    keep_good_documents,
)
from tests.llm.brute_force import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_words,
)
from tests.support.compare import to_sorted_rows
from tests.support.rows import create_df

LABEL_SCHEMA = "doc_id bigint, quality int"


def _compute_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    n_repeated_words = len(
        {start + offset for start in repeat_starts for offset in range(5)}
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def _binomial_cdf(successes: int, trials: int, p: float) -> float:
    outcomes = range(successes + 1)
    return sum(math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in outcomes)


def _generate_text_with_symbols(seed: int, n_symbols: int) -> str:
    return " ".join(generate_words(seed, 100)) + "#" * n_symbols


def test_metrics_match_reference_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "A ", "<é> ", "\n"], k=n))
        for n in range(80)
    ]
    words_at_threshold = (
        generate_words(0, 5) + generate_words(1, 40) + generate_words(0, 5)
    )
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(words_at_threshold),
        " ".join(words_at_threshold[:6] + words_at_threshold[7:]),
    ]
    texts += [" ".join(generate_words(2, 100_000, vocabulary=12)), "same " * 50_000]
    rows = [(None, "no id"), *enumerate(texts), (999, "twice"), (999, "twice")]
    result_df = evaluate_quality(
        documents(spark, rows), create_df(spark, LABEL_SCHEMA, [])
    )
    expected = [
        (doc_id, *(metrics := _compute_quality_metrics(text)), not metrics[-1])
        for doc_id, text in rows
    ]
    assert to_sorted_rows(result_df.select(result_df.columns[:8])) == expected


@pytest.mark.parametrize("successes, trials", [(0, 1), (0, 90), (3, 200), (45, 1000)])
def test_binomial_cdf_and_upper_bound_match_reference(spark, successes, trials):
    count_literals = f"{successes}L", f"{trials}L"
    cdf_expr = quality.binomial_cdf(*count_literals, "0.05D")
    bound_expr = quality.binomial_upper_bound(*count_literals, 0.01)
    result = (
        spark.range(1)
        .selectExpr(f"{cdf_expr} AS cdf", f"{bound_expr} AS bound")
        .first()
    )
    assert result.cdf == pytest.approx(_binomial_cdf(successes, trials, 0.05))
    assert _binomial_cdf(successes, trials, result.bound) == pytest.approx(0.01)


def test_calibration_selects_best_certified_threshold_per_stratum(spark):
    # Bad documents have 15 symbols per 100 words, as do 20% of the good documents in "code".
    groups = [("en", 1, 0, 300), ("en", 1, 7, 2), ("en", 0, 15, 30), ("rare", 1, 0, 70)]
    groups += [
        ("code", 1, 0, 240),
        ("code", 1, 15, 60),
        ("code", 0, 15, 90),
        ("code", 0, 50, 5),
    ]
    groups += [
        ("rare", 0, 50, 9),
        (None, 1, 0, 100),
        (None, 0, 15, 3),
        ("en", None, 15, 2),
    ]
    doc_specs = [group[:3] for group in groups for _ in range(group[3])]
    rows = [
        (doc_id, _generate_text_with_symbols(doc_id, n_symbols), lang)
        for doc_id, (lang, _, n_symbols) in enumerate(doc_specs)
    ]
    label_rows = [(doc_id, label) for doc_id, (_, label, _) in enumerate(doc_specs)]
    docs_df = documents(spark, rows + [row for row in rows if row[2] == "rare"])
    labels_df = create_df(
        spark, LABEL_SCHEMA, [*label_rows, *label_rows, (0, 0), (None, 1), (10**6, 1)]
    )
    risk_control = RiskControl(
        (QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.4, 0.05),), levels=4
    )

    thresholds_df = calibrate_thresholds(docs_df, labels_df, risk_control)

    code, english, unknown = thresholds_df.sort("stratum").collect()
    assert [code.cutoffs, english.cutoffs, unknown.cutoffs] == [
        [0.4],
        *[pytest.approx([0.1])] * 2,
    ]
    assert (english.good_documents, english.good_rejected, code.certified_level) == (
        301,
        2,
        2,
    )
    assert (
        _binomial_cdf(2, 301, english.risk_bound) == pytest.approx(0.05 / 4)
        and english.risk_bound < 0.05
    )
    # 70 good documents would certify a single stratum, but not after Bonferroni correction for four.
    assert 0.05 / 4 < _binomial_cdf(0, 70, 0.05) < 0.05

    max_symbols = {"en": 10, "code": 40, None: 10, "rare": math.inf}
    expected_ids = {
        doc_id
        for doc_id, (lang, _, n_symbols) in enumerate(doc_specs)
        if n_symbols <= max_symbols[lang]
    }
    filtered_df = keep_good_documents(docs_df, thresholds_df, risk_control)
    assert (
        filtered_df.columns == docs_df.columns
        and {row.doc_id for row in filtered_df.collect()} == expected_ids
    )
    assert not any(
        operator in get_executed_plan(filtered_df)
        for operator in ("Python", "Arrow", "Exchange hash")
    )
    result_rows = evaluate_quality(docs_df, labels_df, risk_control).collect()
    assert {row.doc_id for row in result_rows if row.kept} == expected_ids


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality(
            documents(spark, []), create_df(spark, LABEL_SCHEMA, [(1, 1)])
        ).count()
        == 0
    )
