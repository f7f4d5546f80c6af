import math
import random

import numpy as np
import pytest

from segmentkit.llm.gru import (
    END_SYMBOL,
    SYMBOLS,
    UnrolledGru,
    Weights,
    initialise_weights,
    log_likelihoods,
)
from segmentkit.llm.language_model import fit_language_model, score_documents
from tests.llm import brute_force
from tests.llm.corpora import edge_case_rows, random_text, number_to_word, table

UNITS = 4


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    return Weights(
        *(
            rng.normal(0, 0.7, param.shape)
            for param in initialise_weights(np.ones(SYMBOLS), UNITS, 0)
        )
    )


def sequential_text(seed, length):
    """Generate a cyclic word sequence whose order only a context-aware model can learn."""
    start = random.Random(seed).randrange(30)
    return " ".join(number_to_word((start + offset) % 30) for offset in range(length))


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(1)
    inputs, targets = rng.integers(0, SYMBOLS, (2, 6, 3))
    inputs[3, 1], targets[5, 2] = END_SYMBOL, -1
    state = rng.normal(size=(UNITS, 3))
    for name, grad in (
        UnrolledGru(weights, inputs, targets, state).gradient()._asdict().items()
    ):
        delta = 1e-6 * rng.normal(size=grad.shape)
        plus, minus = (
            weights._replace(**{name: getattr(weights, name) + step})
            for step in (delta, -delta)
        )
        losses = [
            -UnrolledGru(perturbed, inputs, targets, state).log_probabilities.sum()
            for perturbed in (plus, minus)
        ]
        assert losses[0] - losses[1] == pytest.approx(
            2 * (grad * delta).sum(), rel=1e-5
        ), name


def test_factored_output_probabilities_sum_to_one(weights):
    gru = UnrolledGru(
        weights,
        np.full((1, SYMBOLS), 7),
        np.arange(SYMBOLS)[None],
        np.ones((UNITS, SYMBOLS)),
    )
    assert np.exp(gru.log_probabilities).sum() == pytest.approx(1)


def test_windowed_batch_likelihoods_match_full_sequence_likelihoods(weights):
    rng = np.random.default_rng(2)
    texts = [
        np.append(rng.integers(1, SYMBOLS, length), END_SYMBOL)
        for length in (0, 900, 3, 3, 40, 17, 0, 250)
    ]
    expected = [
        UnrolledGru(
            weights, np.roll(text, 1)[:, None], text[:, None], np.zeros((UNITS, 1))
        ).log_probabilities.sum()
        for text in texts
    ]
    assert log_likelihoods(weights, np.concatenate(texts)) == pytest.approx(expected)


def test_counts_are_exact_for_common_and_rare_words(spark):
    train_rows = [
        *((i, random_text(i, 80, vocabulary=900)) for i in range(40)),
        *edge_case_rows(),
    ]
    rows = [
        *train_rows,
        (50, random_text("unseen", 30_000)),
        (51, random_text(0, 80, vocabulary=900).upper()),
    ]
    model = fit_language_model(table(spark, train_rows), phases=2, common_words=200)
    actual = score_documents(table(spark, rows), model).collect()
    expected = brute_force.add_one_scores(
        [text for _, text in rows], [text for _, text in train_rows]
    )

    def sort_rows(results):
        return np.array(
            sorted(
                (-1 if doc_id is None else doc_id, *metrics)
                for doc_id, *metrics in results
            )
        )

    assert 0 < len(model.lexicon.common.value[0]) <= 200
    assert sort_rows(row[:4] for row in actual) == pytest.approx(
        sort_rows((r[0], *e) for r, e in zip(rows, expected))
    )
    assert all(math.isfinite(row.score) and row.score < 0 for row in actual)


def test_learned_word_order_generalises_to_held_out_text(spark):
    model = fit_language_model(
        table(spark, [(i, sequential_text(i, 300)) for i in range(600)])
    )
    shuffled = " ".join(
        random.Random(0).sample(sequential_text("new", 300).split(), 300)
    )
    scored_df = score_documents(
        table(spark, [(1, sequential_text("new", 300)), (2, shuffled)]), model
    )
    ordered_row, shuffled_row = sorted(scored_df.collect())
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < ordered_row.base_score < 5 * ordered_row.score


def test_empty_tables(spark):
    model = fit_language_model(table(spark, []), phases=1)
    assert score_documents(table(spark, []), model).collect() == []
    row = score_documents(table(spark, [(1, "two words")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and row.score < 0
