"""Test analytic gradients against finite differences, and batched results against per-sequence results."""

import numpy as np
import pytest

from cohortforge.llm import gru
from cohortforge.llm.bilstm import BidirectionalLstm
from cohortforge.llm.byte_cnn import ByteConvolution


@pytest.fixture
def rng():
    return np.random.default_rng(0)


def randomize_parameters(network, rng):
    """Add Gaussian noise to the parameters, promoting them to double precision, and return the network."""
    network.parameters = {
        name: value + rng.normal(0, 0.3, value.shape)
        for name, value in network.parameters.items()
    }
    return network


def assert_gradients_match_finite_differences(
    network, loss_and_gradients, rng, trainable_masks=None
):
    gradients = loss_and_gradients()[1]
    assert set(gradients) == set(network.parameters)
    for name, value in network.parameters.items():
        step = (
            1e-6
            * rng.standard_normal(value.shape)
            * (trainable_masks or {}).get(name, 1)
        )
        value += step
        loss_plus = loss_and_gradients()[0]
        value -= 2 * step
        loss_minus = loss_and_gradients()[0]
        value += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-4
        ), name


@pytest.fixture
def language_model(rng):
    return randomize_parameters(
        gru.GatedLanguageModel.from_frequencies(
            900 / np.arange(1.0, 13) ** 2, 4, 3, 5, rng
        ),
        rng,
    )


def test_language_model_gradients(language_model, rng):
    inputs, targets = rng.integers(12, size=(2, 7, 4))
    state = rng.normal(size=(5, 4))
    assert_gradients_match_finite_differences(
        language_model, lambda: language_model.gradients(inputs, targets, state), rng
    )


def test_next_symbol_probabilities_sum_to_one(language_model):
    (prefix_score,) = language_model.log_likelihoods(np.array([3, 7]), np.array([0, 2]))
    batched_scores = language_model.log_likelihoods(
        np.ravel([[3, 7, symbol] for symbol in range(12)]), np.arange(0, 37, 3)
    )
    unbatched_scores = [
        language_model.log_likelihoods(np.array([3, 7, symbol]), np.array([0, 3]))[0]
        for symbol in range(12)
    ]
    assert np.exp(np.array(unbatched_scores) - prefix_score).sum() == pytest.approx(
        1, rel=1e-5
    )
    assert batched_scores == pytest.approx(unbatched_scores)


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    language_model, rng, monkeypatch
):
    documents = [
        np.append(rng.integers(1, 12, size), gru.END)
        for size in (40, 0, 3, 17, 9, 25, 2)
    ]
    unbatched_scores = [
        language_model.log_likelihoods(symbols, np.array([0, len(symbols)]))[0]
        for symbols in documents
    ]
    monkeypatch.setattr(gru, "TOKENS_PER_SCORING_WINDOW", 6)
    offsets = np.cumsum([0, *map(len, documents)])
    assert language_model.log_likelihoods(
        np.concatenate(documents), offsets
    ) == pytest.approx(unbatched_scores)


def test_convolution_gradients(rng):
    network = randomize_parameters(
        ByteConvolution.untrained({1: 2, 3: 4}, 3, 4, rng), rng
    )
    network.parameters["filters"] *= network.reach
    windows = rng.integers(256, size=(6, 20), dtype=np.uint8)
    labels = rng.integers(4, size=6)
    assert_gradients_match_finite_differences(
        network,
        lambda: network.gradients(windows, labels),
        rng,
        {"filters": network.reach},
    )


def test_lstm_gradients(rng):
    network = randomize_parameters(BidirectionalLstm.untrained(5, 3, rng), rng)
    inputs = rng.normal(size=(12, 5))
    lengths = np.array([4, 0, 7, 1])
    labels = rng.random(12) < 0.5
    assert_gradients_match_finite_differences(
        network, lambda: network.gradients(inputs, lengths, labels), rng
    )


def test_lstm_is_bidirectional_without_leaking_across_sequences(rng):
    network = randomize_parameters(BidirectionalLstm.untrained(5, 3, rng), rng)
    inputs = rng.normal(size=(8, 5))
    lengths = np.array([3, 5])
    baseline_logits = network.logits(inputs, lengths)
    inputs[5] += 1
    assert (network.logits(inputs, lengths) != baseline_logits).tolist() == [
        False
    ] * 3 + [True] * 5
