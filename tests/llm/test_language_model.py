import random

import pytest

from riskmill.llm.language_model import NgramModel, train_model
from tests.llm.brute_force import BEGIN, ReferenceKneserNey
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_executed_plan
from tests.support.compare import assert_rows_equal


def _generate_markov_text(seed: int, length: int) -> str:
    """Generate synthetic text in which each word usually depends on the previous one."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(length):
        use_prev = rng.random() < 0.7
        state = (
            (3 * state + rng.randrange(2)) % 40
            if use_prev
            else int(rng.paretovariate(0.5))
        )
        words.append(f"W{state}" if seed % 2 else f"w{state}")
    return " ".join(words)


TRAINING_TEXTS = (
    [_generate_markov_text(seed, seed % 50) for seed in range(250)]
    + EDGE_CASE_TEXTS
    + [_generate_markov_text(3, 3)] * 5
)
HELD_OUT_TEXTS = [_generate_markov_text(seed, 40) for seed in range(300, 320)]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_kneser_ney(spark, tmp_path, order):
    model = train_model(
        documents(spark, list(enumerate(TRAINING_TEXTS))), str(tmp_path), order, 700
    )
    assert (
        NgramModel.load(spark, str(tmp_path)) == model and model.vocabulary_shards > 1
    )
    texts = [
        *HELD_OUT_TEXTS,
        *TRAINING_TEXTS[::9],
        *EDGE_CASE_TEXTS,
        "never seen w1",
        _generate_markov_text(400, 30_000),
    ]
    rows = [(None, "w1"), *enumerate(texts), (999, "w2"), (999, "w2")]
    scores_df = model.score(documents(spark, rows))
    reference = ReferenceKneserNey(TRAINING_TEXTS, order)
    assert_rows_equal(
        scores_df.drop("perplexity"),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )
    assert "Exchange" not in get_executed_plan(scores_df)
    if order > 1:
        held_out = scores_df.where(f"doc_id < {len(HELD_OUT_TEXTS)}").toPandas()
        assert held_out["score"].sum() > 0.85 * held_out["unigram_score"].sum()


@pytest.mark.parametrize(
    "context", [(BEGIN, BEGIN), (BEGIN, "w1"), ("w1", "w3"), ("new", "w1")]
)
def test_reference_probabilities_sum_to_one(context):
    reference = ReferenceKneserNey(TRAINING_TEXTS, 3)
    tokens = [*reference.unigrams, "unknown"]
    assert sum(
        reference.probability((*context, token)) for token in tokens
    ) == pytest.approx(1)


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark, tmp_path):
    model = train_model(documents(spark, []), str(tmp_path))
    assert_rows_equal(
        model.score(documents(spark, [(1, "two words")])), [(1, 3, 0, 0, 0, 1)]
    )
    assert model.score(documents(spark, [])).count() == 0
