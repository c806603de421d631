"""A character-level BiLSTM-CRF tagger (Lample et al., 2016) implemented in NumPy.

The model runs on every character of a corpus, so it is kept small and uses hard sigmoid and hard tanh
activations, which are much cheaper than the smooth versions. Arrays are time-major, with the batch
of windows on the last axis. Both directions are computed in the same step.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

_EMBEDDING, _HIDDEN = 6, 8
# Non-ASCII characters are distinguished only by their major Unicode class.
_UNICODE_CLASSES = "LMNPSZC"
_ASCII_SIZE = 128
_CLASS_OF_SYMBOL = np.array(
    [
        _UNICODE_CLASSES.index(unicodedata.category(chr(code))[0])
        for code in range(_ASCII_SIZE)
    ]
    + list(range(len(_UNICODE_CLASSES)))
)

_BATCH, _LEARNING_RATE = 48, 0.02


def to_symbols(text: str) -> np.ndarray:
    """Map each code point to an input symbol. Digits share one symbol, so the model sees only a number's format."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    symbols = np.arange(codes.max(initial=0) + 1).astype(np.uint8)
    symbols[ord("0") : ord("9") + 1] = ord("0")
    for code in np.flatnonzero(np.bincount(codes[codes >= _ASCII_SIZE])).tolist():
        symbols[code] = _ASCII_SIZE + _UNICODE_CLASSES.index(
            unicodedata.category(chr(code))[0]
        )
    return symbols[codes]


class _LstmStep(NamedTuple):
    """Inputs and activations of both LSTMs at one time step. ``gates`` holds input, forget, output and candidate."""

    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    cell: np.ndarray
    hidden: np.ndarray


class Tagger(NamedTuple):
    """Model weights. Symbol and Unicode class embeddings are summed, so unseen characters fall back to their class."""

    symbols: np.ndarray
    classes: np.ndarray
    lstm: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, num_tags: int, rng: np.random.Generator) -> "Tagger":
        lstm = rng.normal(0, 0.1, (2, 4 * _HIDDEN, _EMBEDDING + _HIDDEN + 1))
        lstm[:, :, -1] = np.repeat([0.5, 0.7, 0.6, 0.0], _HIDDEN)
        embeddings = np.zeros((len(_CLASS_OF_SYMBOL), _EMBEDDING)), rng.normal(
            0, 0.7, (len(_UNICODE_CLASSES), _EMBEDDING)
        )
        weights = (
            *embeddings,
            lstm,
            rng.normal(0, 0.3, (2, num_tags, _HIDDEN)),
            np.zeros((num_tags, num_tags)),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """Return the most likely tag sequence for each window using Viterbi decoding."""
        scores = self._emissions(self._steps(windows), windows)
        for t in range(1, len(scores)):
            scores[t] += (scores[t - 1][:, None] + self.transitions[:, :, None]).max(
                axis=0
            )
        tags = np.empty(windows.shape, np.uint8)
        tags[-1] = scores[-1].argmax(axis=0)
        for t in range(len(scores) - 2, -1, -1):
            tags[t] = (scores[t] + self.transitions.take(tags[t + 1], axis=1)).argmax(
                axis=0
            )
        return tags

    def loss_and_gradient(
        self, windows: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Tagger"]:
        """Return the negative log-likelihood of the tags and its gradient with respect to each weight."""
        steps = list(self._steps(windows))
        hidden = np.array([step.hidden for step in steps])
        loss, d_emissions, d_transitions = _crf_loss(
            self._emissions(steps, windows), self.transitions, tags
        )
        d_emissions = np.stack([d_emissions, d_emissions[::-1]], axis=1)
        d_gates = self._backpropagate(steps, self.output.mT @ d_emissions)

        d_embeddings = self.lstm[:, :, :_EMBEDDING].mT @ d_gates
        d_embeddings = (
            (d_embeddings[:, 0] + d_embeddings[::-1, 1])
            .transpose(1, 0, 2)
            .reshape(_EMBEDDING, -1)
        )
        d_symbols = np.array(
            [
                np.bincount(windows.ravel(), grad, len(self.symbols))
                for grad in d_embeddings
            ]
        ).T
        d_classes = np.eye(len(_UNICODE_CLASSES))[_CLASS_OF_SYMBOL].T @ d_symbols
        d_lstm = (d_gates @ np.array([step.inputs for step in steps]).mT).sum(axis=0)
        return loss, Tagger(
            d_symbols,
            d_classes,
            d_lstm,
            (d_emissions @ hidden.mT).sum(axis=0),
            d_transitions,
        )

    def _steps(self, windows: np.ndarray) -> Iterator[_LstmStep]:
        embeddings = self.symbols + self.classes[_CLASS_OF_SYMBOL]
        hidden = cell = np.zeros((2, _HIDDEN, windows.shape[1]), self.lstm.dtype)
        for step_symbols in np.stack([windows, windows[::-1]], axis=1):
            inputs = np.empty(
                (2, self.lstm.shape[2], windows.shape[1]), self.lstm.dtype
            )
            inputs[:, :_EMBEDDING] = embeddings.take(step_symbols, axis=0).mT
            inputs[:, _EMBEDDING:-1], inputs[:, -1] = hidden, 1
            gates = (self.lstm @ inputs).reshape(2, 4, _HIDDEN, -1)
            gates[:, :3].clip(0, 1, out=gates[:, :3])
            gates[:, 3].clip(-1, 1, out=gates[:, 3])
            prev_cell = cell
            cell = (gates[:, 1] * cell + gates[:, 0] * gates[:, 3]).clip(-1, 1)
            hidden = gates[:, 2] * cell
            yield _LstmStep(inputs, gates, prev_cell, cell, hidden)

    def _emissions(self, steps: Iterable[_LstmStep], windows: np.ndarray) -> np.ndarray:
        scores = np.zeros(
            (len(windows), len(self.transitions), windows.shape[1]), self.output.dtype
        )
        for t, step in enumerate(steps):
            forward, backward = self.output @ step.hidden
            scores[t] += forward
            scores[-1 - t] += backward
        return scores

    def _backpropagate(
        self, steps: list[_LstmStep], upstream_grads: np.ndarray
    ) -> np.ndarray:
        """Backpropagate through time and return the gradient of the gate pre-activations at each step."""
        gates = np.array([step.gates for step in steps])
        cells = np.array([step.cell for step in steps])
        local_grads = [
            gates[:, :, 3],
            np.array([step.cell_before for step in steps]),
            cells,
            gates[:, :, 0],
        ]
        d_gates = np.stack(local_grads, axis=2) * ((gates != 0) & (np.abs(gates) < 1))
        is_unclipped = np.abs(cells) < 1
        recurrent_weights = self.lstm[:, :, _EMBEDDING:-1].mT.copy()
        d_hidden = d_cell = 0
        for t in reversed(range(len(steps))):
            d_hidden = d_hidden + upstream_grads[t]
            d_cell = (d_cell + d_hidden * gates[t, :, 2]) * is_unclipped[t]
            d_gates[t] *= np.stack([d_cell, d_cell, d_hidden, d_cell], axis=1)
            d_hidden = recurrent_weights @ d_gates[t].reshape(2, 4 * _HIDDEN, -1)
            d_cell = d_cell * gates[t, :, 1]
        return d_gates.reshape(len(steps), 2, 4 * _HIDDEN, -1)


def _crf_loss(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the CRF loss and its gradients: expected counts (from forward-backward) minus observed counts."""
    max_scores = emissions.max(axis=1, keepdims=True)
    likelihoods = np.exp(emissions - max_scores, dtype=np.float64)
    trans_weights = np.exp(transitions, dtype=np.float64)
    forward = likelihoods.copy()
    backward = np.ones_like(likelihoods)
    scales = np.ones_like(likelihoods[:, :1])
    for t in range(len(tags)):
        if t:
            forward[t] *= trans_weights.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    likelihoods /= scales
    for t in range(len(tags) - 1, 0, -1):
        backward[t - 1] = trans_weights @ (likelihoods[t] * backward[t])

    one_hot = (tags[:, None] == np.arange(len(trans_weights))[:, None]).astype(
        np.float64
    )
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = trans_weights * (
        forward[:-1] @ (likelihoods * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        + max_scores.sum()
        - (one_hot * emissions).sum()
        - (observed_counts * transitions).sum()
    )
    return (
        float(loss),
        (forward * backward - one_hot).astype(emissions.dtype),
        expected_counts - observed_counts,
    )


def fit_tagger(
    windows: np.ndarray,
    tags: np.ndarray,
    probs: np.ndarray,
    num_span_types: int,
    num_steps: int,
) -> Tagger:
    """Train with Adam on batches of windows sampled according to ``probs``, using a fixed seed. Tag 0 means no span."""
    rng = np.random.default_rng(0)
    tagger = Tagger.untrained(num_span_types + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in tagger] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch = rng.choice(len(probs), _BATCH, p=probs)
        _, gradients = tagger.loss_and_gradient(windows[:, batch], tags[:, batch])
        norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        lr = (
            _LEARNING_RATE
            * min(1, 3 * (1 - step / num_steps) + 0.05)
            * np.sqrt(1 - 0.98**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            tagger, gradients, first_moments, second_moments, strict=True
        ):
            clipped = gradient / max(norm, _BATCH)
            m += 0.1 * (clipped - m)
            v += 0.02 * (clipped**2 - v)
            weight -= lr * m / (np.sqrt(v) + 1e-6)
    return tagger
